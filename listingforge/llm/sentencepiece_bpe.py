"""SentencePiece encoding and decoding by a table of merged prefixes.

A merge-type model joins the best-scored neighbours again and again. Its result
has two properties that make a table over prefixes possible: cut after any piece,
it is the encoding of that prefix, and it is valid exactly if all neighbouring
pieces are compatible, which means that the text of the two alone is encoded as
these two. So each prefix has one last piece: among the pieces that an automaton
finds to end there, the one compatible with the last piece of what precedes it.
Going back from the end of the text by these last pieces gives the ids.

No piece crosses from one word, number or run of signs to the next, so texts are
cut there, and a task remembers the ids of frequent words.
"""

from __future__ import annotations

import os
import re
from functools import cached_property
from hashlib import sha256
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import whole_text

SPACE = "▁"
#: Words, signs, single digits and gaps. A raised two goes with the signs, since
#: public models have a piece that joins it to a full stop.
_WORDS = re.compile(rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^\w{SPACE}]|[_²])+|{SPACE}*\d|{SPACE}+")
#: Words that a task remembers before it forgets them all.
_REMEMBERED = 600_000


class MergeTokenizer:
    """Encoder and decoder for the merge-type model in ``model``, the bytes of a
    model file with byte fallback and without normalisation."""

    def __init__(self, model: bytes):
        self.model = model
        self.known: dict[str, tuple[int, ...]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

    def __reduce__(self):
        return MergeTokenizer, (self.model,)

    @cached_property
    def _tables(self):
        """Scores by piece, the automaton, words that may be cut, texts and bytes by id."""
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        hidden = {i for i in range(len(names)) if library.is_control(i) or library.is_unknown(i)}
        data = [bytes([int(names[i][3:-1], 16)]) if library.is_byte(i) else
                b"" if i in hidden else names[i].replace(SPACE, " ").encode() for i in range(len(names))]
        usable = {names[i]: i for i in range(len(names)) if i not in hidden and not library.is_byte(i)}
        self.scores = {piece: library.get_score(i) for piece, i in usable.items()}
        automaton = ahocorasick.Automaton()
        for piece, i in usable.items():
            if self.merged(piece) == [piece]:
                automaton.add_word(piece, (i, len(piece)))
        automaton.make_automaton()
        cut = all(_WORDS.match(piece).end() == len(piece) for piece in usable)
        raw = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return automaton, cut, names, data, raw, library.eos_id()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the plain rule: join the best-scored
        neighbours, the leftmost of equals, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1),
                       key=lambda i: (self.scores.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _word(self, word: str) -> tuple[int, ...]:
        automaton, _, names, _, raw, _ = self._tables
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        compatible = self.compatible
        for end, found in automaton.iter(word):
            end += 1
            if last[end] is not None:
                continue
            start = end - found[1]
            before = last[start]
            if before is not None:
                pair = (before[0], found[0])
                fits = compatible.get(pair)
                if fits is None:
                    a, b = names[pair[0]], names[pair[1]]
                    fits = compatible[pair] = self.merged(a + b) == [a, b]
                if not fits:
                    continue
            last[end] = found
        ids, at = [], len(word)
        while at:
            if last[at] is None:
                ids += [raw[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(last[at][0])
                at -= last[at][1]
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, with the end id and without the start id."""
        _, cut, _, _, _, end = self._tables
        if not text:
            return [end]
        spaced = SPACE + text.replace(" ", SPACE)
        words = _WORDS.findall(spaced) if cut else [spaced]
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
            self.compatible.clear()
        for word in words:
            if word not in known:
                known[word] = self._word(word)
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        ids.append(end)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids have none."""
        data = b"".join(map(self._tables[3].__getitem__, ids))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def read_model(path: str | None = None) -> MergeTokenizer:
    """The tokenizer of a model file; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return MergeTokenizer(file.read())


def encoded(documents: DataFrame, tokenizer: MergeTokenizer, text_column: str = "text") -> Column:
    """The ids of each whole text as an array; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.encode(t) for t in texts], dtype=object)

    encode.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(encode, "array<int>")(whole_text(text_column))


def token_digests(documents: DataFrame, tokenizer: MergeTokenizer, *, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and fingerprint both.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (with the end id),
    ``ids_sha256`` (of the decimal ids with spaces between) and ``decoded_sha256``.
    A null text counts as empty. Other columns are ignored, and an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = shared.value.encode(text)
            rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         sha256(shared.value.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digest.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return (documents.select(F.col(id_column).alias("doc_id"), found(whole_text(text_column)).alias("found"))
            .select("doc_id", "found.*"))
