"""Toxicity scores of whole texts, read through their disguises.

Words are restored by the noisy-channel reader and then looked up in a lexicon
of words and word beginnings that was learned from labelled documents. The
beginnings catch inflected forms that no labelled document held. Neighbouring
words are also read as one, unless all of them are ordinary words.

Reading every word would take long. A text is first reduced to a form without gaps,
signs and repeats, in which look-alikes are merged. An automaton finds there all places
where a word of the lexicon can stand, and only these are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.deobfuscation import Reader, bare, count_trigrams, folded
from listingforge.llm.tables import share_of, stored, whole_text

#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Share of the labelled documents that hold an ordinary word without being toxic.
ORDINARY = 0.001
#: Chance that a text without any word of the lexicon is toxic.
LEAK = 0.02
#: Words that a task remembers before it forgets them all.
_REMEMBERED = 300_000
_WORDS = re.compile(r"\S+")
#: Signs at the end of a word, which stand for no letter.
_TAILS = re.compile(r"[^\w\s@$]+(?!\S)")


def features(word: str) -> list[str]:
    """The word itself, marked by a space at its end, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


def sketch(text: str) -> list[int]:
    """Four smallest hashes of a text's five-word runs; near copies have at least
    one of them in common."""
    words = text.lower().split()
    runs = {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    hashes = np.array([crc32(run.encode("utf-8", "surrogatepass")) for run in runs], np.uint32)
    return [int((hashes * np.uint32(factor)).min()) for factor in (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def one_of_each_family(sketches: list[list[int]]) -> list[int]:
    """Indexes of the first text of each group that shared sketch values connect."""
    parent = list(range(len(sketches)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict[tuple[int, int], int] = {}
    for i, values in enumerate(sketches):
        for key in enumerate(values):
            a, b = top(first.setdefault(key, i)), top(i)
            parent[max(a, b)] = min(a, b)
    return [i for i, above in enumerate(parent) if i == above]


@dataclass
class ToxicityModel:
    """A lexicon of features with the chance that a document holding one is toxic,
    and the ordinary words, which alone make up no other."""

    reader: Reader
    lexicon: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    known: dict[str, float] = field(default_factory=dict)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the reduced forms of the lexicon; built by each process for itself."""
        found = ahocorasick.Automaton()
        for feature in self.lexicon:
            if form := folded(feature)[0]:
                found.add_word(form, len(form))
        found.make_automaton()
        return found

    def word_score(self, seen: str) -> float:
        """The highest chance that the lexicon gives a word as it was seen."""
        score = self.known.get(seen)
        if score is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            # A space marks words read as one: that must be in the lexicon up to its last letter.
            rest = 1 if " " in seen else len(seen)
            score = self.known[seen] = max(
                (self.lexicon.get(f, 0.0) for word in self.reader.readings(seen.replace(" ", ""))
                 for f in features(word) if len(f) >= len(word) - rest), default=0.0)
        return score

    def run_score(self, words: list[str]) -> float:
        """The same for neighbouring words read as one; ordinary words are left apart."""
        own = [bare(w) for w in words]
        return 0.0 if self.ordinary.issuperset(own) else self.word_score(" ".join(own))

    def suspects(self, lowered: str) -> tuple[set[str], set[tuple[str, ...]]]:
        """The words of a text, and the runs of words, that may hide a word of the lexicon."""
        words: set[str] = set()
        runs: set[tuple[str, ...]] = set()
        if not self.lexicon:
            return words, runs
        form, begins, ends = folded(_TAILS.sub(lambda m: " " * len(m[0]), lowered))
        found = [(end - size + 1, end) for end, size in self.automaton.iter(form)] if len(self.automaton) else []
        if found:
            spans = [(m.start(), m.end()) for m in _WORDS.finditer(lowered)]
            starts = np.array([start for start, _ in spans])
            # A repeated letter may stretch over several words, and the hidden word begin or end in each.
            place = [np.searchsorted(starts, at, "right") - 1 for at in (begins, ends)]
            for first, last in set(found):
                for i in range(place[0][first], place[1][first] + 1):
                    for j in range(max(i, place[0][last]), place[1][last] + 1):
                        own = tuple(lowered[a:b] for a, b in spans[i:j + 1])
                        words.update(own[:1] if i == j else ())
                        runs.update([own] if i < j else ())
        return words, runs

    def score(self, text: str) -> float:
        """Chance that the whole text is toxic: each different word is
        independent evidence, or the clearest run of words counts if that says more."""
        clean, split = 1.0, 1.0
        words, runs = self.suspects(text.lower())
        for word in words:
            clean *= 1.0 - self.word_score(word)
        for run in runs:
            split = min(split, 1.0 - self.run_score(list(run)))
        return 1.0 - (1.0 - LEAK) * min(clean, split)


def _evidence(toxic: np.ndarray, held: np.ndarray, base: float) -> np.ndarray:
    """Likelihood ratio of features held by more toxic documents than the share
    ``base`` explains; zero for the others."""
    clean = held - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (held * base)), 0.0)
                     + np.where(clean > 0, clean * np.log(clean / (held * (1 - base))), 0.0))
    return np.where(toxic > held * base, ratio, 0.0)


def choose_lexicon(names: list[str], held_by: list[np.ndarray], toxic: np.ndarray,
                   min_evidence: float) -> dict[str, float]:
    """Pick the feature with the most evidence again and again, each time among
    the documents that no picked feature explains.

    ``held_by`` has, for each document, the indexes of the ``names`` it holds. The
    ordinary words of a toxic text that was copied many times thus drop out once
    its insults are picked. ``min_evidence`` holds for all documents together; of
    those that are left, a third of it is enough, since insults often stand side by
    side; a feature that nearly always means toxic is kept in any case. Of equal
    features the longest goes first.
    """
    order = sorted(range(len(names)), key=lambda i: (-len(names[i]), names[i]))
    place = np.argsort(order)
    documents = [place[own] for own in held_by]
    holders: list[list[int]] = [[] for _ in names]
    held, bad = np.zeros(len(names)), np.zeros(len(names))
    for i, own in enumerate(documents):
        held[own] += 1
        bad[own] += toxic[i]
        for f in own:
            holders[f].append(i)
    left, total, lexicon = np.ones(len(documents), bool), len(documents), {}
    toxic_left = float(toxic.sum())
    base = min(toxic_left / max(total, 1), 0.999)
    strong = _evidence(bad, held, base) >= min_evidence
    overall = (bad + base) / (held + 1)
    while names and 0 < toxic_left:
        base = min(toxic_left / total, 0.999)
        chance = (bad + 3 * base) / (held + 3)
        found = np.where(strong & (chance >= 0.75), _evidence(bad, held, base), 0.0)
        best = int(found.argmax())
        if found[best] < min_evidence / 3:
            break
        lexicon[names[order[best]]] = float(max(chance[best], overall[best]))
        for i in holders[best]:
            if left[i]:
                left[i], total, toxic_left = False, total - 1, toxic_left - toxic[i]
                held[documents[i]] -= 1
                bad[documents[i]] -= toxic[i]
    return {names[order[i]]: float(overall[i]) for i in np.flatnonzero(strong & (overall >= 0.9))} | lexicon


def fit(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", max_labels: int = 20_000, min_evidence: float = 20.0) -> ToxicityModel:
    """Learn the character model from all ``documents`` and the lexicon from those
    that ``labels`` marks 0 or 1.

    About ``max_labels`` labels are used, chosen by hashed id, which bounds what is
    broadcast and what the lexicon is chosen from. A feature enters the lexicon if
    most documents that hold it are toxic and its likelihood ratio against the
    average share is at least ``min_evidence``. Rows without an id, text or label
    teach nothing; without any labels the lexicon is empty.
    """
    reader = Reader(count_trigrams(documents, text_column))
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    chosen = F.broadcast(share_of(known, id_column, max_labels)
                         .select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .where(F.col("text").isNotNull()).join(chosen, "id").select("text", "toxic"))

    known_features: dict[str, list[str]] = {}

    def held(text: str) -> set[str]:
        found = set()
        for word in set(reader.words(text)):
            if word not in known_features:
                if len(known_features) >= _REMEMBERED:
                    known_features.clear()
                known_features[word] = [f for w in reader.readings(word) for f in features(w)]
            found.update(known_features[word])
        return found

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else seen).update(held(text) | {""})
        seen.update(toxic)
        yield pd.DataFrame({"feature": np.array(list(seen), object), "held": list(seen.values()),
                            "toxic": [toxic[f] for f in seen]})

    counts = stored(texts.mapInPandas(count, "feature string, held long, toxic long")
                    .groupBy("feature").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")), "features")
    total = counts.where(F.col("feature") == "").first()
    if not total or not total["toxic"]:
        return ToxicityModel(reader, {})
    # A feature that all its documents' labels could not make significant is left out here.
    names = [r["feature"] for r in counts.where((F.col("feature") != "") & (F.col("toxic") >= 4)
                                                & (2 * F.col("toxic") >= F.col("held"))).select("feature").collect()]
    place = {name: i for i, name in enumerate(names)}
    clean = F.col("held") - F.col("toxic")
    ordinary = frozenset(r["feature"].rstrip() for r in counts.where(
        F.col("feature").endswith(" ") & (clean >= max(2, ORDINARY * total["held"]))).select("feature").collect())

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "toxic": batch["toxic"], "sketch": [sketch(text) for text in batch["text"]],
                "held": [[place[f] for f in held(text) if f in place] for text in batch["text"]]})

    rows = sorted(texts.mapInPandas(candidates, "toxic int, sketch array<long>, held array<int>").collect())
    # Near copies bring the same words again and again; one of each family is enough.
    kept = [rows[i] for label in (0, 1) for own in [[i for i, r in enumerate(rows) if r["toxic"] == label]]
            for i in map(own.__getitem__, one_of_each_family([rows[i]["sketch"] for i in own]))]
    return ToxicityModel(reader, choose_lexicon(
        names, [np.array(r["held"], int) for r in kept], np.array([r["toxic"] for r in kept]), min_evidence),
        ordinary)


def toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """The chance from 0 to 1 that each whole text is toxic; a null text counts as
    empty and gets the score of a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter(map(shared.value.score, texts), np.float64, len(texts)))

    scores.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(scores, "double")(whole_text(text_column))
