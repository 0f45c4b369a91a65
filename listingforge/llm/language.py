"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import share_of

#: What a text without letters is given.
UNDETERMINED = "und"
ORDERS = (2, 3)
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK = 1 << 20


def gram_buckets(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Hashed n-grams of a whole text in lower case, with a space at both ends, a
    bounded piece at a time; ``buckets`` is a power of two."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for start in range(0, len(codes), _CHUNK):
        for n in ORDERS:
            piece = codes[start:start + _CHUNK + n - 1]
            if len(piece) < n:
                continue
            key = piece[:len(piece) - n + 1]
            for i in range(1, n):
                key = key * _MULTIPLIER + piece[i:len(piece) - n + 1 + i]
            yield (key * _MULTIPLIER + np.uint32(n)) * _MULTIPLIER >> shift


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and log probabilities by n-gram bucket and language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    grams: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = self.priors.copy()
        for found in gram_buckets(text, len(self.grams)):
            total += self.grams[found].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(documents: DataFrame, *, text_column: str = "text", language_column: str = "lang",
        id_column: str = "doc_id", max_documents: int = 50_000, buckets: int = 1 << 14) -> LanguageModel:
    """Learn from the rows of ``documents`` that have a text and a language.

    About ``max_documents`` of them are read, chosen by hashed id. Only n-gram
    counts by language and bucket leave the tasks. Without any such row the
    model knows no language and predicts ``und``.
    """
    labelled = share_of(documents.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()),
                        id_column, max_documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                own = totals.setdefault(language, np.zeros(buckets + 1, np.int64))
                own[buckets] += 1
                for found in gram_buckets(text, buckets):
                    own[:buckets] += np.bincount(found, minlength=buckets)
        for language, own in totals.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": own[used]})

    counts = (labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((buckets + 1, len(languages)))
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))
          if languages else []] = counts["n"]
    grams = table[:buckets] + 0.5
    rows = table[buckets]
    return LanguageModel(languages, np.log(rows / max(rows.sum(), 1)),
                         np.log(grams / grams.sum(axis=0)).astype(np.float32))


def predicted(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """A column with the fields ``lang_pred`` and ``score`` for each whole text.

    The model reaches the tasks as one broadcast of buckets times languages
    numbers. A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])

    identify.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(identify, "lang_pred string, score double")(F.col(text_column))
