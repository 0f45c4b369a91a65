"""Multinomial naive Bayes over word counts, kept as distributed tables.

The model is two small aggregates rather than a dense matrix:

* class statistics: training documents and tokens per class;
* a term table: one row per vocabulary term with its count in every class.

With add-one (``alpha``) smoothing and unsmoothed priors the score of a
document ``d`` for class ``c`` is::

    ln(N_c / N) + sum_t tf(d,t) * ln(n(c,t)/alpha + 1) - L_d * ln(T_c/alpha + V)

Terms absent from a class add zero to the sum, so no class-by-vocabulary grid
is ever built. Scoring joins a document's term counts with the term table and
sums per document; a document with no known token keeps its prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.functions import text

#: Scores closer than this, relative to the best score, count as tied; ties
#: go to the lowest class.
TIE_TOLERANCE = 1e-9

#: Largest term table, in estimated bytes, broadcast to every task when
#: scoring. The estimate counts the measured term bytes plus a per-row
#: overhead and eight bytes per numeric column, so a wide table (one count
#: column per fold and class) is broadcast only when it really is small.
#: Of larger tables only the frequent terms are broadcast.
BROADCAST_BYTES = 64 << 20

#: Bytes a broadcast hash table spends per row beyond its values.
ROW_OVERHEAD_BYTES = 48

#: A term is frequent if it has more rows than this share of a shuffle partition.
FREQUENT_SHARE = 4


class GradingError(RuntimeError):
    """The training data cannot produce a model."""


def document_terms(docs: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Term counts per document: ``keys..., term, tf``.

    Every document also gets one marker row with a null ``term`` and
    ``tf = 0``, so that documents without tokens survive every later join and
    the document attributes in ``keys`` travel with the counts.
    """
    exploded = docs.select(*keys, F.explode(
        F.concat(text.tokens(text_col), F.array(F.lit(None).cast("string")))).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count("term").alias("tf"))


@dataclass
class NaiveBayesModel:
    """A trained model: class statistics on the driver (one entry per class)
    and the term table as a distributed frame."""

    classes: list[int]
    n_docs: list[int]
    n_tokens: list[int]
    vocabulary_size: int
    terms: DataFrame
    alpha: float = 1.0
    term_bytes: int = 0

    @property
    def n_train(self) -> int:
        return sum(self.n_docs)

    def log_prior(self, i: int) -> float:
        return math.log(self.n_docs[i] / self.n_train)

    def log_denominator(self, i: int) -> float:
        return math.log(self.n_tokens[i] / self.alpha + self.vocabulary_size)

    def count_column(self, i: int) -> str:
        return f"n_{i}"

    def class_frame(self) -> DataFrame:
        """Class side of the model as a frame: grade, n_docs, n_tokens,
        log_prior, log_denominator."""
        spark = self.terms.sparkSession
        rows = [(c, d, t, self.log_prior(i), self.log_denominator(i))
                for i, (c, d, t) in enumerate(zip(self.classes, self.n_docs, self.n_tokens))]
        return spark.createDataFrame(
            rows, "grade int, n_docs bigint, n_tokens bigint, log_prior double, "
                  "log_denominator double")

    def term_frame(self) -> DataFrame:
        """Term side of the model, long form: grade, term, n, log_likelihood,
        one row per grade and term that occurs in it."""
        entries = [F.struct(F.lit(c).cast("int").alias("grade"),
                            F.col(self.count_column(i)).alias("n"),
                            F.lit(self.log_denominator(i)).alias("den"))
                   for i, c in enumerate(self.classes)]
        return (self.terms.select("term", F.explode(F.array(*entries)).alias("e"))
                .where(F.col("e.n") >= 1)
                .select(F.col("e.grade").alias("grade"), "term",
                        F.col("e.n").cast("long").alias("n"),
                        (F.log(F.col("e.n") / F.lit(self.alpha) + 1) - F.col("e.den"))
                        .alias("log_likelihood")))


def fit(doc_terms: DataFrame, is_train: Column, label: str = "quality",
        alpha: float = 1.0) -> NaiveBayesModel:
    """Train on the documents where ``is_train`` holds.

    ``doc_terms`` comes from :func:`document_terms` with ``label`` among its
    keys. Classes are the distinct training labels, priors are not smoothed.
    """
    train = doc_terms.where(is_train)
    stats = (train.groupBy(label)
             .agg(F.count_if(F.col("term").isNull()).alias("n_docs"),
                  F.sum("tf").alias("n_tokens"))
             .where(F.col("n_docs") > 0)
             .orderBy(label)
             .collect())
    if not stats:
        raise GradingError("no training rows: the model cannot be trained")
    if any(row[label] is None for row in stats):
        raise GradingError("training rows include a null grade")
    classes = [int(row[label]) for row in stats]
    counts = [F.sum(F.when(F.col(label) == F.lit(c), F.col("tf")).otherwise(0))
              .alias(f"n_{i}") for i, c in enumerate(classes)]
    terms = (train.where(F.col("term").isNotNull())
             .groupBy("term")
             .agg(F.count(F.lit(1)).alias("train_rows"), F.sum("tf").alias("occurrences"),
                  *counts)
             .persist(StorageLevel.MEMORY_AND_DISK))
    size, term_bytes = measure_terms(terms)
    if size == 0:
        raise GradingError("the training rows contain no token: empty vocabulary")
    return NaiveBayesModel(classes=classes,
                           n_docs=[int(r["n_docs"]) for r in stats],
                           n_tokens=[int(r["n_tokens"]) for r in stats],
                           vocabulary_size=size, terms=terms, alpha=alpha,
                           term_bytes=term_bytes)


def measure_terms(terms: DataFrame) -> tuple[int, int]:
    """Rows of a term table and the UTF-8 bytes of its terms, in one pass."""
    row = terms.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.octet_length("term")), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def broadcastable(n_terms: int, term_bytes: int, numeric_columns: int) -> bool:
    """Whether a term table of this size fits the broadcast budget."""
    estimate = term_bytes + n_terms * (ROW_OVERHEAD_BYTES + 8 * numeric_columns)
    return estimate <= BROADCAST_BYTES


def join_terms(docs: DataFrame, side: DataFrame, n_terms: int, term_bytes: int) -> DataFrame:
    """Look up the terms of documents in a table with one row per term.

    ``side`` holds ``term``, ``train_rows`` (how many documents have the term) and any
    values. Rows whose term it lacks are left out; the marker rows of the documents
    stay, with nulls.

    A table within the broadcast budget is broadcast and the documents are
    not shuffled. Of a larger one, the terms that would fill a good part of a shuffle
    partition by themselves (a media type word occurs in nearly every text) are
    broadcast; there can only be a few for each partition. Marker rows meet only
    these, so they stay where they are, and just the rare terms are shuffled.
    """
    found = F.col("term").isNull() | F.col("train_rows").isNotNull()
    if broadcastable(n_terms, term_bytes, len(side.columns) - 1):
        return docs.join(F.broadcast(side), "term", "left").where(found)
    parts = FREQUENT_SHARE * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = (side.agg(F.sum("train_rows")).first()[0] or 0) / parts
    frequent = F.broadcast(side.where(F.col("train_rows") > limit))
    return (docs.join(frequent, "term", "left").where(found)
            .unionByName(docs.where(F.col("term").isNotNull())
                         .join(F.broadcast(frequent.select("term")), "term", "left_anti")
                         .join(side.where(F.col("train_rows") <= limit), "term")))


def _model_side(model: NaiveBayesModel) -> DataFrame:
    weights = [F.log(F.col(model.count_column(i)) / F.lit(model.alpha) + 1).alias(f"w_{i}")
               for i in range(len(model.classes))]
    return model.terms.select("term", "train_rows", *weights)


def score(model: NaiveBayesModel, doc_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score every document in ``doc_terms`` (one row per document, ``keys``
    carried along) and add ``score_<i>`` columns, one per class in
    ``model.classes`` order, plus ``known_tokens`` (L_d)."""
    k = len(model.classes)
    side = _model_side(model)
    joined = join_terms(doc_terms, side, model.vocabulary_size, model.term_bytes)
    known = F.col("w_0").isNotNull()
    sums = (joined.groupBy(*keys)
            .agg(F.sum(F.when(known, F.col("tf")).otherwise(0)).alias("known_tokens"),
                 *[F.sum(F.when(known, F.col("tf") * F.col(f"w_{i}")).otherwise(0.0))
                   .alias(f"_s_{i}") for i in range(k)]))
    scores = [(F.lit(model.log_prior(i)) + F.col(f"_s_{i}")
               - F.col("known_tokens") * F.lit(model.log_denominator(i))).alias(f"score_{i}")
              for i in range(k)]
    return sums.select(*keys, "known_tokens", *scores)


def best_score(model: NaiveBayesModel) -> Column:
    cols = [F.col(f"score_{i}") for i in range(len(model.classes))]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def prediction(model: NaiveBayesModel) -> Column:
    """The class with the highest score; scores within the relative tie
    tolerance of the best count as tied and the lowest class wins."""
    best = best_score(model)
    threshold = best - F.abs(best) * F.lit(TIE_TOLERANCE)
    order = sorted(range(len(model.classes)), key=lambda i: model.classes[i])
    choices = [F.when(F.col(f"score_{i}") >= threshold, F.lit(model.classes[i]))
               for i in order]
    return (choices[0] if len(choices) == 1 else F.coalesce(*choices)).cast("int")


def posteriors(model: NaiveBayesModel, scored: DataFrame, key: str) -> DataFrame:
    """One row per document and class: ``key, grade, probability``, the
    softmax of the scores (computed relative to the best score)."""
    best = best_score(model)
    k = len(model.classes)
    shifted = scored.select(key, *[F.exp(F.col(f"score_{i}") - best).alias(f"e_{i}")
                                   for i in range(k)])
    total = sum((F.col(f"e_{i}") for i in range(1, k)), F.col("e_0"))
    entries = [F.struct(F.lit(c).cast("int").alias("grade"),
                        (F.col(f"e_{i}") / total).alias("probability"))
               for i, c in enumerate(model.classes)]
    return (shifted.select(key, F.explode(F.array(*entries)).alias("p"))
            .select(key, "p.grade", "p.probability"))


def save_model(model: NaiveBayesModel, path: str) -> None:
    """Write a trained model as two Parquet tables under ``path``, which must
    not exist yet."""
    spark = model.terms.sparkSession
    model.terms.write.mode("errorifexists").parquet(f"{path}/terms")
    rows = [(i, c, d, t, model.vocabulary_size, float(model.alpha), model.term_bytes)
            for i, (c, d, t) in enumerate(zip(model.classes, model.n_docs, model.n_tokens))]
    (spark.createDataFrame(rows, "idx int, grade int, n_docs bigint, n_tokens bigint, "
                                 "vocabulary_size bigint, alpha double, term_bytes bigint")
     .coalesce(1).write.mode("errorifexists").parquet(f"{path}/classes"))


def load_model(spark, path: str) -> NaiveBayesModel:
    """Read a model written by :func:`save_model`; nothing is retrained."""
    rows = spark.read.parquet(f"{path}/classes").orderBy("idx").collect()
    if not rows:
        raise GradingError(f"no model classes under {path}")
    return NaiveBayesModel(classes=[int(r["grade"]) for r in rows],
                           n_docs=[int(r["n_docs"]) for r in rows],
                           n_tokens=[int(r["n_tokens"]) for r in rows],
                           vocabulary_size=int(rows[0]["vocabulary_size"]),
                           terms=spark.read.parquet(f"{path}/terms"),
                           alpha=float(rows[0]["alpha"]),
                           term_bytes=int(rows[0]["term_bytes"]))


@dataclass
class HeldOutScores:
    """Scores of every document by the models that did not learn from it: one row
    per document and model (``_m``), with ``score_<i>`` for each of ``classes``, null
    where the model has no such class."""

    scored: DataFrame
    classes: list[int]
    n_train: list[int]
    terms: DataFrame

    def prediction(self) -> Column:
        """The best class; ties within the relative tolerance go to the lowest."""
        scores = [F.col(f"score_{i}") for i in range(len(self.classes))]
        best = scores[0] if len(scores) == 1 else F.greatest(*scores)
        threshold = best - F.abs(best) * F.lit(TIE_TOLERANCE)
        choice = [F.when(score >= threshold, F.lit(c)) for score, c in zip(scores, self.classes)]
        return choice[0] if len(choice) == 1 else F.coalesce(*choice)

    def probability(self, predicted: str) -> Column:
        """The model's probability of the class in the column ``predicted``."""
        scores = [F.col(f"score_{i}") for i in range(len(self.classes))]
        chosen = F.coalesce(*[F.when(F.col(predicted) == c, score) for score, c in zip(scores, self.classes)])
        return 1 / sum((F.coalesce(F.exp(score - chosen), F.lit(0.0)) for score in scores), F.lit(0.0))


def evaluate_many(doc_terms: DataFrame, group: Column, train_groups: Sequence[Sequence[int]],
                  test_groups: Sequence[Sequence[int]], n_groups: int, label: str = "quality",
                  alpha: float = 1.0) -> list[tuple[int, int, int]]:
    """Train and test the models of :func:`score_held_out`; returns ``(n_train,
    n_test, n_correct)`` per model."""
    held_out = score_held_out(doc_terms, group, train_groups, test_groups, n_groups, label, alpha)
    results = (held_out.scored.select("_m", label, held_out.prediction().alias("_p"))
               .groupBy("_m").agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(F.col("_p") == F.col(label)).alias("ok"))
               .collect())
    held_out.terms.unpersist()
    by_model = {r["_m"]: (int(r["n"]), int(r["ok"])) for r in results}
    return [(n, *by_model.get(m, (0, 0))) for m, n in enumerate(held_out.n_train)]


def score_held_out(doc_terms: DataFrame, group: Column, train_groups: Sequence[Sequence[int]],
                   test_groups: Sequence[Sequence[int]], n_groups: int, label: str = "quality",
                   alpha: float = 1.0) -> HeldOutScores:
    """Train several models and score their test documents in one pass over the
    term counts.

    Every document belongs to one of ``n_groups`` groups (a fold, or a band of
    demand positions). Model ``m`` trains on the groups in
    ``train_groups[m]`` and is tested on those in ``test_groups[m]``. Counts
    are aggregated once per (group, class, term); each model's counts are
    sums of its groups' columns, and each test document is scored only by
    the models that hold it out.
    """
    models = range(len(train_groups))
    tagged = doc_terms.withColumn("_g", group.cast("int"))
    stats = (tagged.groupBy("_g", label)
             .agg(F.count_if(F.col("term").isNull()).alias("docs"),
                  F.sum("tf").alias("tokens"))
             .collect())
    classes = sorted({int(r[label]) for r in stats if r[label] is not None and r["docs"] > 0})
    docs = {(r["_g"], r[label]): int(r["docs"]) for r in stats}
    tokens = {(r["_g"], r[label]): int(r["tokens"]) for r in stats}

    def total(table, groups, c):
        return sum(table.get((g, c), 0) for g in groups)

    n_docs = [[total(docs, train_groups[m], c) for c in classes] for m in models]
    n_tokens = [[total(tokens, train_groups[m], c) for c in classes] for m in models]
    for m in models:
        if sum(n_docs[m]) == 0:
            raise GradingError(f"model {m} has no training rows")
    column = {(g, i): f"n_{g}_{i}" for g in range(n_groups) for i in range(len(classes))}
    counts = [F.sum(F.when((F.col("_g") == g) & (F.col(label) == c), F.col("tf")).otherwise(0))
              .alias(column[(g, i)])
              for g in range(n_groups) for i, c in enumerate(classes)]
    terms = (tagged.where(F.col("term").isNotNull()).groupBy("term")
             .agg(F.count(F.lit(1)).alias("train_rows"), *counts)
             .persist(StorageLevel.MEMORY_AND_DISK))

    def model_count(m, i):
        cols = [F.col(column[(g, i)]) for g in train_groups[m]]
        return sum(cols[1:], cols[0]) if cols else F.lit(0)

    def in_vocabulary(m):
        return sum((model_count(m, i) for i in range(1, len(classes))), model_count(m, 0)) > 0

    sizes_row = terms.agg(F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum(F.octet_length("term")), F.lit(0)).alias("b"),
                          *[F.count_if(in_vocabulary(m)).alias(f"v_{m}") for m in models]).first()
    vocab = [int(sizes_row[f"v_{m}"]) for m in models]

    side = terms.select("term", "train_rows", *[F.col(c) for c in column.values()])
    testers = [[m for m in models if g in test_groups[m]] for g in range(n_groups)]
    which = F.element_at(F.array(*[F.array(*[F.lit(m) for m in ms]).cast("array<int>")
                                   for ms in testers]), F.col("_g") + 1)
    rows = join_terms(tagged.withColumn("_m", F.explode(which)), side,
                      int(sizes_row["n"]), int(sizes_row["b"]))
    model_col = F.col("_m") + 1

    def per_model(values):
        return F.element_at(F.array(*values), model_col)

    known = per_model([in_vocabulary(m) for m in models])
    known = F.coalesce(known, F.lit(False))
    weights = [per_model([F.log(model_count(m, i) / F.lit(alpha) + 1) for m in models])
               for i in range(len(classes))]
    sums = (rows.groupBy("asset_id", "_m", label)
            .agg(F.sum(F.when(known, F.col("tf")).otherwise(0)).alias("_l"),
                 *[F.sum(F.when(known, F.col("tf") * weights[i]).otherwise(0.0)).alias(f"_s_{i}")
                   for i in range(len(classes))]))

    def literal(values):
        return F.element_at(F.array(*[F.lit(v) for v in values]), model_col)

    scores = []
    for i in range(len(classes)):
        priors = [math.log(n_docs[m][i] / sum(n_docs[m])) if n_docs[m][i] else None
                  for m in models]
        dens = [math.log(n_tokens[m][i] / alpha + vocab[m]) for m in models]
        prior = literal([p if p is not None else 0.0 for p in priors])
        present = literal([p is not None for p in priors])
        scores.append(F.when(present, prior + F.col(f"_s_{i}") - F.col("_l") * literal(dens)))
    return HeldOutScores(
        sums.select("asset_id", "_m", label, *[score.alias(f"score_{i}") for i, score in enumerate(scores)]),
        classes, [sum(n) for n in n_docs], terms)
