"""Quality of documents from the quality of their lines.

A linear-chain conditional random field labels every line good or bad. It looks at
measures of the line and of the lines before and after it, and at how labels follow
each other, so a table inside an article is judged with the text around it. The
forward-backward algorithm gives each line its chance to be good, and the average of
these chances, weighted by the length of the lines, tells the quality of the document. A
logistic curve turns it into the chance that the document itself counts as good.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import share_of, whole_text

#: Kinds of characters: ends of lines, spaces, letters, capitals, digits, punctuation, other signs.
END, SPACE, LETTER, CAPITAL, DIGIT, MARK, SIGN = range(7)
#: Shares are turned into steps at these values.
STEPS = np.array([1e-9, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75, 0.95])
#: The step of a neighbour that does not exist.
NOTHING = len(STEPS) + 1
MEASURES = 9
#: A line's own measures, those of the line before and of the line after it.
PLACES = 3
#: Lines of a long text that are learned from as one chain.
CHAIN = 64


def _kind(code: int) -> int:
    char = chr(code)
    if char == "\n":
        return END
    if char.isspace():
        return SPACE
    if char.isalpha():
        return CAPITAL if char.isupper() else LETTER
    if char.isdigit():
        return DIGIT
    return MARK if char in ".,;:!?'\"-()" or unicodedata.category(char) in ("Pi", "Pf", "Pd") else SIGN


#: Kinds of the characters up to U+2FFF; later ones count as letters.
_KINDS = np.array([_kind(code) for code in range(0x3000)] + [LETTER], np.uint8)


def measured(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The length of every line of a whole text, and its measures as steps.

    The measures are the shares of capitals, digits, punctuation, other signs and spaces,
    of words that repeat the word before, of words that were not there before, the length
    of words, and the length of the line.
    """
    kinds = _KINDS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0x3000)]
    lines = text.split("\n")
    ends = np.cumsum(kinds == END)
    found = np.bincount((ends - (kinds == END)) * 7 + kinds, minlength=7 * len(lines)).reshape(-1, 7).astype(float)
    length = found.sum(axis=1) - found[:, END]
    words = [line.split() for line in lines]
    count = np.fromiter(map(len, words), float, len(lines))
    again = np.fromiter((sum(map(eq, w, w[1:])) for w in words), float, len(lines))
    different = np.fromiter((len(set(w)) for w in words), float, len(lines))
    letters, size, some = found[:, LETTER] + found[:, CAPITAL], np.maximum(length, 1), np.maximum(count, 1)
    shares = np.stack([found[:, CAPITAL] / np.maximum(letters, 1), found[:, DIGIT] / size, found[:, MARK] / size,
                       found[:, SIGN] / size, found[:, SPACE] / size, again / some, different / some,
                       (length - found[:, SPACE]) / some / 20, np.log2(length + 1) / 12], axis=1)
    return length, np.searchsorted(STEPS, shares, "right").astype(np.uint8)


def _weights_used(steps: np.ndarray) -> np.ndarray:
    """For every line, the places of its weights: one for each measure and neighbour."""
    nothing = np.full((1, MEASURES), NOTHING, np.uint8)
    seen = np.concatenate([steps, np.r_[nothing, steps[:-1]], np.r_[steps[1:], nothing]], axis=1)
    return seen + np.arange(PLACES * MEASURES) * (NOTHING + 1)


@dataclass(frozen=True)
class LineModel:
    """Weights of measures in favour of a good line, and of a label after another."""

    weights: np.ndarray
    follows: np.ndarray
    curve: tuple[float, float] = (-3.0, 6.0)

    def chances(self, steps: np.ndarray) -> np.ndarray:
        """The chance of each line of one text to be good, given all its lines."""
        good = np.exp(np.clip(self.weights[_weights_used(steps)].sum(axis=1), -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.follows).tolist()
        forward, b, g = [], 1.0, 1.0
        for i, own in enumerate(good):
            b, g = (b * bb + g * gb, (b * bg + g * gg) * own) if i else (1.0, own)
            b, g = b / (b + g), g / (b + g)
            forward.append((b, g))
        b = g = 1.0
        chances = []
        for own, (fb, fg) in zip(reversed(good), reversed(forward)):
            chances.append(fg * g / (fb * b + fg * g))
            b, g = bb * b + bg * own * g, gb * b + gg * own * g
            b, g = b / (b + g), g / (b + g)
        return np.array(chances[::-1])

    def share(self, length: np.ndarray, steps: np.ndarray) -> float:
        """The share of a text that stands on good lines."""
        return float(np.average(self.chances(steps), weights=length + 1))

    def score(self, text: str) -> float:
        """The chance of a whole text to be good."""
        start, rise = self.curve
        return float(1 / (1 + np.exp(-start - rise * self.share(*measured(text)))))


def fitted_curve(shares: Sequence[float], good: Sequence[bool], ridge: float = 1e-2) -> tuple[float, float]:
    """Start and rise of the logistic curve through the labels of documents, by Newton's method."""
    inputs = np.stack([np.ones(len(shares)), np.array(shares)], axis=1)
    values, label, pull = np.array(LineModel.curve), np.array(good, float), ridge * np.eye(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ values))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull
        values = values + np.linalg.solve(bend, inputs.T @ (label - chance) - pull @ values)
    return float(values[0]), float(values[1])


def train(chains: Sequence[np.ndarray], good: Sequence[bool], rounds: int = 150, decay: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the labels of all lines.

    ``chains`` are the measured lines of texts, and all lines of a text carry its label.
    """
    order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
    sizes = np.array([len(chains[i]) for i in order])
    label = np.array([good[i] for i in order], float)
    used = np.concatenate([_weights_used(chains[i]) for i in order])
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    # Lines at one place of all chains that are long enough: these are the first so many chains.
    at = [first[:n] + t for t, n in enumerate((sizes[:, None] > np.arange(sizes[0])).sum(axis=0))]
    label_of_line = np.repeat(label, sizes)
    n_weights = PLACES * MEASURES * (NOTHING + 1)
    values = np.zeros(n_weights + 4)
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    pairs = np.array([[(1 - label) @ (sizes - 1), 0], [0, label @ (sizes - 1)]])
    for step in range(1, rounds + 1):
        own = np.exp(np.clip(values[:n_weights][used].sum(axis=1), -30, 30))
        own = np.stack([np.ones_like(own), own], axis=1)
        follows = np.exp(values[n_weights:].reshape(2, 2))
        forward, backward = np.empty_like(own), np.ones_like(own)
        for t, lines in enumerate(at):
            reached = own[lines] * (forward[lines - 1] @ follows if t else 1.0)
            forward[lines] = reached / reached.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for lines in reversed(at[1:]):
            ahead = own[lines] * backward[lines]
            both = forward[lines - 1][:, :, None] * follows * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind = ahead @ follows.T
            backward[lines - 1] = behind / behind.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance = chance[:, 1] / chance.sum(axis=1)
        rest = np.repeat(label_of_line - chance, used.shape[1])
        gradient = np.r_[np.bincount(used.ravel(), rest, n_weights), (pairs - expected).ravel()] / len(used)
        gradient -= decay * values
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values += 0.2 * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:n_weights], values[n_weights:].reshape(2, 2))


def fit(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_labels: int = 6_000) -> LineModel:
    """Learn from the ``documents`` that ``labels`` marks 0 (bad) or 1 (good).

    About ``max_labels`` labels are used, chosen by hashed id. That bounds what is
    broadcast, and only the measures of these texts reach the driver. Rows without an id,
    text or label teach nothing, and repeated ones count each time; without any labels
    every text is given 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    chosen = F.broadcast(share_of(known, id_column, max_labels)
                         .select(F.col(id_column).alias("id"), F.col(label_column).alias("good")))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
             .where(F.col("text").isNotNull()).join(chosen, "id").select("id", "text", "good"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [measured(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype(str).astype(object), "good": batch["good"],
                                "lengths": [length.tobytes() for length, _ in found],
                                "steps": [steps.tobytes() for _, steps in found]})

    rows = sorted(tuple(r) for r in texts.mapInPandas(
        measure, "id string, good int, lengths binary, steps binary").collect())
    if not rows:
        return LineModel(np.zeros(PLACES * MEASURES * (NOTHING + 1)), np.zeros((2, 2)))
    good = [bool(label) for _, label, *_ in rows]
    lines = [(np.frombuffer(lengths), np.frombuffer(steps, np.uint8).reshape(-1, MEASURES))
             for *_, lengths, steps in rows]
    chains = [(steps[start:start + CHAIN], label) for (_, steps), label in zip(lines, good)
              for start in range(0, len(steps), CHAIN)]
    model = train(*zip(*chains))
    return replace(model, curve=fitted_curve([model.share(*own) for own in lines], good))


def quality(documents: DataFrame, model: LineModel, text_column: str = "text") -> Column:
    """The quality from 0 to 1 of each whole text. A null text counts as empty, and an
    empty one as a single line without characters."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter(map(shared.value.score, texts), np.float64, len(texts)))

    scores.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(scores, "double")(whole_text(text_column))
