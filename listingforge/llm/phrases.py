"""Mining of phrases whose words occur together far more often than by chance.

Counting every run of one to three words exactly would keep a counter for each run
that occurs once. Instead the runs are dealt by hash into slices, and each slice is
summarised after Misra and Gries: when there are more counters than the capacity, all
are lowered until they fit. Summaries of different tasks can be merged. With a capacity
above the occurrences in the slice divided by the threshold, no run that reaches
the threshold can lose its counter. A second pass over the texts then counts
exactly the runs that are left.

The survivors reach the second pass as a bitmap of fixed size. A run that shares its
bit with a survivor is counted too, and drops out with its exact count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import stored, whole_text
from listingforge.operators.ranking import number_rows

#: The language of rows without one.
UNDETERMINED = "und"
#: Most words of a phrase.
LONGEST = 3
#: Size of the survivors' bitmap, as a power of two: 32 MiB.
FILTER_BITS = 28
#: Words that a task gathers before it counts them.
CHUNK = 1_000_000
#: Bytes of a long text that are split into words at a time, about.
STRETCH = 4_000_000

_BREAK = b"."
_TO_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """Words of one language as numbers, with a break between pieces of text."""

    def __init__(self):
        numbers = count()
        self.known: dict[bytes, int] = defaultdict(numbers.__next__)
        self.known[_BREAK]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        """Split a whole text into words; only spaces, tabs and the ends of pieces part them."""
        data = text.encode("utf-8", "surrogatepass").lower().translate(_TO_BREAKS)
        start = 0
        while start < len(data):
            # Very long texts are split a stretch at a time, each up to the end of a piece.
            end = data.find(b"\n", start + STRETCH) + 1 or len(data)
            words = data[start:end].replace(b"\n", b" . ").split()
            self.parts += [np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
            self.size += len(words) + 1
            start = end

    def runs(self, language: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where runs of so many words start and what they hash to."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.known), np.uint64, len(self.known))
        self.ids = np.concatenate([*self.parts, np.zeros(1, np.int32)])
        words = hashes[self.ids]
        at = np.flatnonzero(self.ids)
        run = np.full(len(at), xxhash.xxh64_intdigest(language.encode("utf-8", "surrogatepass")), np.uint64)
        for length in range(1, LONGEST + 1):
            run = (run ^ words[at + length - 1]) * _MIX
            run ^= run >> np.uint64(29)
            yield length, at, run * _MIX
            going_on = self.ids[at + length] != 0
            at, run = at[going_on], run[going_on]

    def counted(self, at: np.ndarray, length: int) -> Iterator[tuple[list[str], np.ndarray]]:
        """The runs that start at the given places as text, with their exact counts, some
        at a time."""
        names = list(self.known)
        key = self.ids[at].astype(np.int64)
        for i in range(1, length):
            # Numbers of shorter runs stay below the count of places, so that keys fit 64 bits.
            key = np.unique(key, return_inverse=True)[1] * len(names) + self.ids[at + i]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        places = at[first]
        for start in range(0, len(places), 50_000):
            words = self.ids[places[start:start + 50_000, None] + np.arange(length)].tolist()
            yield ([b" ".join(map(names.__getitem__, own)).decode("utf-8", "replace") for own in words],
                   n[start:start + 50_000])


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[str, Chunk]]:
    """Gather texts by language and hand them on whenever there are ``size`` words."""
    open_ones: dict[str, Chunk] = defaultdict(Chunk)
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            open_ones[language].add(text)
            if sum(c.size for c in open_ones.values()) >= size:
                yield from open_ones.items()
                open_ones.clear()
    yield from open_ones.items()


def merged(summaries: Iterable[tuple[np.ndarray, np.ndarray]], capacity: int,
           gather: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Merge Misra-Gries summaries (keys, counts) into one with at most ``capacity`` counters.

    A count falls short of the true one by less than all occurrences divided by
    ``capacity``. Summaries are gathered until they hold ``gather`` counters, so few
    merges are needed.
    """
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    waiting, size = [], 0
    for more in chain(summaries, [None]):
        if more is not None:
            waiting.append(more)
            size += len(more[0])
            if size < gather:
                continue
        keys, place = np.unique(np.concatenate([keys, *(k for k, _ in waiting)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, *(n for _, n in waiting)]), len(keys)).astype(np.int64)
        waiting, size = [], 0
        if len(keys) > capacity:
            counts = counts - np.partition(counts, len(keys) - capacity - 1)[len(keys) - capacity - 1]
            keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def survivors(texts: DataFrame, min_count: int, chunk: int = CHUNK, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap with the bits of all runs that can occur ``min_count`` times in one
    language. ``texts`` has ``lang`` and ``text``.

    A run's hash begins with its slice, and the 32 bits behind that are its key. Runs
    that share a key are counted as one, which loses none."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About 4 MB of text for each slice, and a whole number of bytes of the bitmap.
    slices = min(max(3, (total >> 22).bit_length()), filter_bits - 3)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, words in _chunks(batches, chunk):
            keys, counts = np.unique(np.concatenate([run >> np.uint64(32 - slices) for _, _, run in words.runs(language)]),
                                     return_counts=True)
            ends = np.searchsorted(keys >> np.uint64(32), np.arange(1 << slices), "right")
            keys = keys.astype(np.uint32)
            starts = np.r_[0, ends[:-1]]
            held = np.flatnonzero(ends > starts)
            yield pd.DataFrame({
                "slice": held, "mass": [int(counts[starts[i]:ends[i]].sum()) for i in held],
                "keys": [keys[starts[i]:ends[i]].tobytes() for i in held],
                "counts": [counts[starts[i]:ends[i]].astype(np.uint32).tobytes() for i in held]})

    def survive(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, _ = merged(((np.frombuffer(k, np.uint32), np.frombuffer(c, np.uint32).astype(np.int64))
                          for k, c in zip(rows["keys"], rows["counts"])), int(rows["mass"].sum()) // min_count + 1)
        bits = np.zeros(1 << filter_bits - slices, bool)
        bits[keys >> np.uint32(32 - (filter_bits - slices))] = True
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    parts = (texts.mapInPandas(summarise, "slice long, mass long, keys binary, counts binary")
             .groupBy("slice").applyInPandas(survive, "slice long, bits binary"))
    bitmap = np.zeros((1 << slices, 1 << filter_bits - slices - 3), np.uint8)
    for row in parts.collect():
        bitmap[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def frequent_runs(texts: DataFrame, min_count: int, chunk: int = CHUNK, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The exact count of every run of one to three words that occurs at least
    ``min_count`` times in its language: ``lang``, ``words``, ``phrase`` and ``n``.

    The row with ``words`` 0 counts all words of the language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(survivors(texts, min_count, chunk, filter_bits))

    def rows(language: str, length: int, found: list[str], n: np.ndarray | list[int]) -> pd.DataFrame:
        return pd.DataFrame({"lang": np.full(len(found), language, object), "words": length,
                             "phrase": np.array(found, object), "n": n})

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, words in _chunks(batches, chunk):
            for length, at, run in words.runs(language):
                bit = run >> np.uint64(64 - filter_bits)
                kept = shared.value[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1
                if length == 1:
                    yield rows(language, 0, [""], [len(at)])
                for found, n in words.counted(at[kept.astype(bool)], length):
                    yield rows(language, length, found, n)

    # Each row is a sum already, so tasks hand them on without a table of their own to add them up.
    return (texts.mapInPandas(recount, "lang string, words int, phrase string, n long")
            .repartition("lang", "words", "phrase").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def _part(first: int, length: int) -> Column:
    """Some words of a phrase, from the one at place ``first``."""
    return F.array_join(F.slice(F.split("phrase", " "), first + 1, length), " ")


def _without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """Drop phrases inside a longer one that has at least ``share`` percent of their count."""
    inner = F.array(*[F.when(F.col("words") > length, _part(first, length)) for length in range(2, LONGEST)
                      for first in range(LONGEST - length + 1)])
    inside = stored(phrases.select("lang", F.explode(inner).alias("phrase"), "n").where(F.col("phrase").isNotNull())
                    .groupBy("lang", "phrase").agg(F.max("n").alias("longer")), "inside")
    return (phrases.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * share)).drop("longer"))


def collocations(documents: DataFrame, *, text_column: str = "text", language_column: str = "lang",
                 min_count: int = 10, inside_share: int = 50, top: int = 2_000, chunk: int = CHUNK,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase counts at least ``min_count`` times; a cut after its first or second word
    gives two parts, and its score is a million times its squared count divided by the
    counts of both parts, rounded down, at the cut where that is least. Phrases that
    mostly occur inside a longer one, in at least ``inside_share`` percent, are left out.
    Phrases do not cross punctuation marks or line ends, and A-Z count as a-z.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of
    its parts), ``n`` (all words of the language) and ``score``. Equal scores are ordered by
    count, then by the phrase's bytes. A null text counts as empty and a null language
    as ``und``. Repeated rows count each time. An empty table gives an empty result, and
    other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col(language_column).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                             whole_text(text_column).alias("text"))
    runs = stored(frequent_runs(texts, min_count, chunk, filter_bits), "runs")
    phrases = runs.where(F.col("words") > 1)
    cuts = F.array(*[F.when(F.col("words") > k, F.struct(
        F.lit(k).alias("k"), _part(0, k).alias("first"), _part(k, LONGEST).alias("rest"))) for k in range(1, LONGEST)])
    parts = runs.where(F.col("words") > 0).select("lang", F.col("phrase").alias("part"), F.col("n").alias("held"))
    exact = "decimal(38,0)"
    scored = (_without_parts(phrases, inside_share)
              .select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).where("cut IS NOT NULL")
              .select("lang", "phrase", "a", "cut.*")
              .join(parts.withColumnsRenamed({"part": "first", "held": "l"}), ["lang", "first"])
              .join(parts.withColumnsRenamed({"part": "rest", "held": "r"}), ["lang", "rest"])
              .withColumn("score", F.expr(f"(cast(1000000 as {exact}) * cast(a as decimal(15,0)) * a)"
                                          f" div (cast(l as decimal(19,0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.*", (-F.col("cut.score")).alias("down"), (-F.col("a")).alias("fewer")))
    ranked, *_ = number_rows(scored, ["lang", "down", "fewer", "phrase"])
    firsts = stored(ranked.groupBy("lang").agg(F.min("position").alias("start"))
                    .join(runs.where(F.col("words") == 0).select("lang", "n"), "lang"), "languages")
    return (ranked.join(firsts, "lang").withColumn("rank", F.col("position") - F.col("start") + 1)
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
