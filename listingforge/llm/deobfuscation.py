"""Noisy-channel reading of disguised words.

A writer's word passes a channel that swaps letters for look-alike digits and
signs, repeats letters and puts gaps between them. What was seen becomes a
lattice of what may have been written, each way with the cost of its disguise,
and a Viterbi search picks the reading that is likeliest under a character
trigram model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import whole_text

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Costs of the channel, in nats.
SWAPPED, REPEATED, SPACED = 1.0, 0.5, 0.2

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüý"
#: Symbols of the character model: a gap, any other sign, then the letters.
GAP, OTHER, SYMBOLS = 0, 1, 2 + len(_LETTERS)
_CODE = {c: i + 2 for i, c in enumerate(_LETTERS)} | dict.fromkeys(" \t\n\r\f\v", GAP)
_LATIN = np.array([_CODE.get(chr(i).lower(), OTHER) for i in range(256)], np.int32)

_SIGNS = re.escape("".join(LOOKALIKES))
_SPACED = re.compile(r"(?<!\w)[^\W_](?:[ .\-_*]{1,2}[^\W_]){3,}(?!\w)")
_SUSPECT = re.compile(rf"[^\W\d_][{_SIGNS}]|[{_SIGNS}][^\W\d_]|([^\W\d_])\1|[^\W\d_][\W_]+\w|\w[\W_]+[^\W\d_]")
#: Where words may meet without a space: at any sign, or at those that stand for no letter.
_MEETINGS = re.compile(r"[\W_]+"), re.compile(rf"[^\w{_SIGNS}]+|_+")
_EDGES = re.compile(r"^[^\w@$!|+€]+|[^\w@$]+$")


#: What each character of the first 65,536 is folded to: look-alikes to their letter, and signs to nothing.
_FOLDED = np.array([ord({"l": "i"}.get(c, c)) if (c := LOOKALIKES.get(chr(i), chr(i))[0]).isalnum() else 0
                    for i in range(1 << 16)] + [0], np.uint16)


def folded(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """A lower-case text without gaps and signs, with look-alikes merged and repeats collapsed,
    and where each character of that form begins and ends in the text.

    A word and all its disguises have one form, so a search there misses none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _FOLDED[np.minimum(codes, 1 << 16)]
    at = np.flatnonzero(kinds)
    kinds = kinds[at]
    first = np.flatnonzero(np.r_[kinds[:1] > 0, kinds[1:] != kinds[:-1]])
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    return kinds[first].tobytes().decode("utf-16-le", "surrogatepass"), at[first], at[last]


def count_trigrams(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each symbol follows each pair of symbols in all whole texts."""
    cells = SYMBOLS ** 3

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, length = np.zeros(cells, np.int64), [], 0
        for last, text in chain(((False, t) for batch in batches for t in batch["text"]), [(True, "")]):
            waiting += ["  ", text]
            length += len(text)
            if last or length > 1_000_000:
                codes = _LATIN[np.frombuffer("".join([*waiting, "  "]).encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=cells)
                waiting, length = [], 0
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    counts = (documents.select(whole_text(text_column).alias("text"))
              .mapInPandas(count, "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(cells, np.int64)
    total[counts["cell"].to_numpy(int)] = counts["n"]
    return total.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def bare(seen: str) -> str:
    """A word without the signs around it that stand for no letter."""
    return seen if seen.isalpha() else _EDGES.sub("", seen)


class Reader:
    """Restores disguised words under a character model.

    ``trigrams`` are the counts of :func:`count_trigrams`; with no text behind
    them, every reading is equally likely and the cheapest disguise wins.
    """

    def __init__(self, trigrams: np.ndarray):
        smooth = trigrams + 0.1
        self.log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()

    @staticmethod
    def lattice(seen: str) -> list[list[tuple[str, float]]]:
        """For each run of equal characters, what may have been written and its cost."""
        steps = []
        for char, run in groupby(seen):
            n = len(list(run))
            if char.isalpha():
                steps.append([(char * min(n, 2), REPEATED * (n > 2))] + [(char, REPEATED)] * (n > 1))
            elif char in LOOKALIKES:
                steps.append([(char * n, 0.0)] + [(c * k, SWAPPED + REPEATED * (n > k))
                                                  for c in LOOKALIKES[char] for k in range(1, min(n, 2) + 1)])
            else:
                steps.append([(char * n, 0.0), ("", SPACED)])
        return steps

    def read(self, seen: str) -> str:
        """The likeliest original of one disguised word, by an exact search."""
        best = {(GAP, GAP): (0.0, None)}
        for options in [*self.lattice(seen), [(" ", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in best.items():
                for text, cost in options:
                    x, y, total = a, b, score - cost
                    for char in text:
                        z = _CODE.get(char, OTHER)
                        total += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or reached[x, y][0] < total:
                        reached[x, y] = (total, (path, text))
            best = reached
        path, parts = max(best.values())[1], []
        while path:
            path, text = path
            parts.append(text)
        return "".join(reversed(parts)).rstrip(" ")

    def word(self, seen: str) -> str:
        """A lower-case word without the signs around it, restored if it may be
        disguised: by a look-alike, a repeated letter or a sign inside it."""
        word = bare(seen)
        return self.read(word) if _SUSPECT.search(word) else word

    def readings(self, seen: str) -> set[str]:
        """What a run of characters without a space may say: the word as it was seen,
        the word restored, and the words that meet at its signs, each restored.

        The seen form stays because a double letter may be part of the word."""
        word = bare(seen)
        if word.isalnum() and not _SUSPECT.search(word):
            return {word}
        found = {word, self.read(word)}
        if not word.isalnum():
            found.update(self.word(part) for meeting in _MEETINGS for part in meeting.split(word) if part != word)
        return found

    def words(self, text: str) -> list[str]:
        """All words of a whole text in lower case as they were seen, but with
        letters that were set apart joined to the word they spell."""
        lowered = text.lower()
        spelled = [w for m in _SPACED.finditer(lowered) for w in self.read(m[0]).split()]
        return lowered.split() + spelled
