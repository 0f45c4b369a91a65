"""Ready-made jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.llm import (exact_dedup, language, licenses, packing, phrases, quality, sentencepiece_bpe, sharding,
                              simhash, toxicity)
from listingforge.llm.tables import bucket, read
from listingforge.session import output_dir


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of
    documents linked by steps of two bits or fewer."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), width=3, radius=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled
    documents outside the held-out third."""
    docs = read(spark, tables_dir, "documents")
    held_out = bucket("doc_id", 3) == 1
    model = language.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predicted(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the
    held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    held_out = bucket("doc_id", 5) == 0
    model = toxicity.fit(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out third."""
    docs = read(spark, tables_dir, "documents")
    held_out = bucket("doc_id", 3) == 1
    model = quality.fit(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


#: The same groups by comparing whole texts.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 16,384 bytes without repeated texts."""
    return packing.packed_sequences(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, each with its position.

    The map balances bytes, so a further shard is filled by rebalancing it and
    ``grown_shard`` stays null. The map of each folder of tables is kept among the
    outputs and edited when its documents have changed.
    """
    maps = f"{output_dir(spark)}/shard-maps/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
    placed = sharding.sharded(read(spark, tables_dir, "documents"), shards=16, map_folder=maps)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or contains."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of every document, with digests of its ids and of the text
    they decode to."""
    return sentencepiece_bpe.token_digests(read(spark, tables_dir, "documents"), sentencepiece_bpe.read_model())


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


#: The same phrases by counting every run of words.
DOCUMENT_PHRASES_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\f\r]')) AS piece
  FROM documents),
worded AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces),
runs AS (
  SELECT lang, k, phrase, count(*) AS f
  FROM (SELECT lang, k, unnest(list_transform(range(1, len(w) - k + 2),
                                              lambda i: array_to_string(w[i:i + k - 1], ' '))) AS phrase
        FROM worded, (VALUES (1), (2), (3)) AS sizes(k) WHERE len(w) >= k)
  GROUP BY ALL),
totals AS (SELECT lang, sum(f) AS n FROM runs WHERE k = 1 GROUP BY lang),
candidates AS (SELECT lang, k, phrase, f AS a FROM runs WHERE k > 1 AND f >= 10),
cuts AS (
  SELECT lang, phrase, a, c, string_split(phrase, ' ') AS w
  FROM candidates, (VALUES (1), (2)) AS places(c) WHERE c < k),
scored AS (
  SELECT cuts.lang, cuts.phrase, a, c, x.f AS l, y.f AS r,
         1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f) AS score
  FROM cuts JOIN runs x ON x.lang = cuts.lang AND x.k = c AND x.phrase = array_to_string(w[:c], ' ')
  JOIN runs y ON y.lang = cuts.lang AND y.k = len(w) - c AND y.phrase = array_to_string(w[c + 1:], ' ')),
least AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, c) = 1),
outermost AS (
  SELECT * FROM least WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer WHERE longer.lang = least.lang AND longer.k = 3 AND 100 * longer.a >= 50 * least.a
      AND len(string_split(least.phrase, ' ')) = 2
      AND (starts_with(longer.phrase, least.phrase || ' ') OR ends_with(longer.phrase, ' ' || least.phrase)))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM outermost)
SELECT lang, rank, phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
