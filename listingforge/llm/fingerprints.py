"""Document fingerprints from spot signatures.

A signature starts at a common word such as "the" or "und" and is the chain of the
next content words. Running text is full of such spots, while menus, tables and
other page furniture have few, so the set of a text's signatures stands for its
prose. Two fingerprints are compared by the Jaccard likeness of their sets.

To find alike texts, sets are partitioned by length: a set can only be alike to
one of its own or a neighbouring partition. Inside, only sets that share one of
their first few signatures are compared, which loses no match.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from listingforge.llm.tables import stored, whole_text

#: Common words of English, German, French and Spanish at which signatures start.
ANCHORS = (
    "a an and are as at be by for from had has have he in is it not of on or she that the this to was were which with "
    "als auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle est et il la le les par pas pour que qui sur un une "
    "al con del el en es las lo los no para por se su una y").split()
#: Content words in a signature.
CHAIN = 3
#: Buckets in which signatures are counted to tell common ones from rare ones.
BUCKETS = 1 << 16


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of a text's hashed signatures.

    Words are runs of letters and digits in lower case. A chain at the end of a text
    may be shorter. A text without any spot has its whole sequence of words as
    its one signature, and one without words has none.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def content(all_words: Column) -> Column:
        marked = F.transform(all_words, lambda w, i: F.struct(
            w.alias("word"), F.when(i > 0, F.get(all_words, i - 1)).alias("before")))
        return F.filter(marked, lambda m: ~m["word"].isin(ANCHORS))

    def chains(kept: Column) -> Column:
        spots = F.transform(kept, lambda m, i: F.when(m["before"].isin(ANCHORS), F.xxhash64(
            m["before"], *[F.get(kept, i + k)["word"] for k in range(chain)])))
        return F.filter(spots, lambda s: s.isNotNull())

    # One-element arrays give a name to each intermediate result, so that none is computed twice.
    found = F.transform(F.array(words), lambda w: F.struct(w.alias("words"), content(w).alias("kept")))
    found = F.transform(found, lambda f: F.struct(f["words"].alias("words"), chains(f["kept"]).alias("spots")))
    return F.get(F.transform(found, lambda f: F.when(
        (F.size(f["spots"]) == 0) & (F.size(f["words"]) > 0), F.array(F.xxhash64(F.array_join(f["words"], " "))))
        .otherwise(F.array_sort(F.array_distinct(f["spots"])))), 0)


def fingerprint(found: Column) -> Column:
    """A set of signatures as text: 16 hexadecimal digits for each."""
    return F.lower(F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard likeness of two sets from 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def _levels(sets: DataFrame) -> Column:
    """How common signatures are, for each of :data:`BUCKETS` buckets of them: the
    binary digits of their number in all sets, as a constant array."""
    counts = (sets.select(F.explode("signatures").alias("signature"))
              .groupBy(F.pmod("signature", F.lit(BUCKETS)).cast("int").alias("bucket")).count())
    levels = ["0"] * BUCKETS
    for bucket, n in counts.collect():
        levels[bucket] = str(n.bit_length())
    return F.split(F.lit(" ".join(levels)), " ").cast("array<tinyint>")


def alike(probes: DataFrame, sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of a probe and a set with a likeness of at least ``threshold``.

    Both tables have one row per set, with ``set_id`` and ``signatures``. Returns
    ``probe_id``, ``set_id`` and ``likeness``. Empty or null sets match nothing.
    """
    size = F.size("signatures")
    levels = _levels(sets)

    def partition(length: Column) -> Column:
        return F.floor(F.log(length.cast("double")) / -log(threshold) + 1e-9)

    def indexed(table: DataFrame, name: str, partitions: Column) -> DataFrame:
        # Sets that are alike share a signature among the first of each, in any fixed order.
        # With the rarest first, common passages bring few sets together.
        ranked = F.array_sort(F.transform("signatures", lambda s: F.named_struct(
            F.lit("level"), F.get(levels, F.pmod(s, F.lit(BUCKETS)).cast("int")), F.lit("signature"), s)))
        first = F.slice(ranked, 1, (size - F.ceil(size * threshold - 1e-9) + 1).cast("int"))
        return (table.where(size > 0)
                .select(F.col("set_id").alias(name), size.alias(f"{name}_size"), F.explode(partitions).alias("part"),
                        first["signature"].alias("first"))
                .withColumn("signature", F.explode("first")).drop("first"))

    here = partition(size)
    pairs = (indexed(probes, "probe", F.array(here - 1, here, here + 1))
             .join(indexed(sets, "found", F.array(here)), ["part", "signature"])
             .where((F.col("probe_size") >= F.col("found_size") * threshold - 1e-9)
                    & (F.col("found_size") >= F.col("probe_size") * threshold - 1e-9))
             .select("probe", "found").distinct())
    return (pairs.join(probes.select(F.col("set_id").alias("probe"), F.col("signatures").alias("left")), "probe")
            .join(sets.select(F.col("set_id").alias("found"), F.col("signatures").alias("right")), "found")
            .select(F.col("probe").alias("probe_id"), F.col("found").alias("set_id"),
                    likeness(F.col("left"), F.col("right")).alias("likeness"))
            .where(F.col("likeness") >= threshold))


def alike_documents(documents: DataFrame, searched: Column, *, threshold: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Search all documents for those alike to the ones that ``searched`` marks.

    Returns ``doc_id``, ``n_alike`` and ``least_alike_id`` for each marked row: how
    many other rows have a likeness of at least ``threshold``, and the smallest id
    among these and the row itself. Rows with equal fingerprints are compared once,
    whatever their number. A null text counts as empty. Texts without words are alike
    to none: 0 and null. Other columns are ignored; an empty table gives an empty result.
    """
    marked = stored(
        documents.select(F.col(id_column).alias("doc_id"), F.coalesce(searched, F.lit(False)).alias("searched"),
                         signatures(whole_text(text_column)).alias("signatures"))
        .withColumn("set_id", F.unhex(F.md5(fingerprint(F.col("signatures"))))), "signatures")
    sets = stored(
        marked.where(F.size("signatures") > 0).groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("least_id"),
             F.bool_or("searched").alias("searched"), F.first("signatures").alias("signatures")), "sets")
    totals = stored(
        alike(sets.where("searched"), sets, threshold).join(sets.select("set_id", "members", "least_id"), "set_id")
        .groupBy(F.col("probe_id").alias("set_id"))
        .agg((F.sum("members") - 1).alias("n_alike"), F.min("least_id").alias("least_alike_id")), "alike")
    return (marked.where("searched").select("doc_id", "set_id").join(totals, "set_id", "left")
            .select("doc_id", F.coalesce("n_alike", F.lit(0)).alias("n_alike"), "least_alike_id"))


def compared(documents: DataFrame, in_order: WindowSpec, *, edited_column: str = "edited",
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and its edited version, and compare the text with that
    version and with the text of the next row in the window ``in_order``.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, which
    is null for the last row of a window. Null texts count as empty. Columns that the
    window does not use are ignored, and an empty table gives an empty result.
    """
    own, edited = whole_text(text_column), whole_text(edited_column)
    # The next row's signatures are handed on, so that each text is read once.
    found = documents.withColumns({
        "_n_chars": F.length(own).cast("long"), "_edited_sha256": F.sha2(edited, 256),
        "_own": signatures(own), "_edited": signatures(edited)}).withColumn("_next", F.lead("_own").over(in_order))
    return found.select(
        F.col(id_column).alias("doc_id"), F.col("_n_chars").alias("n_chars"),
        F.col("_edited_sha256").alias("edited_sha256"), fingerprint(F.col("_own")).alias("fingerprint"),
        fingerprint(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        F.when(F.col("_next").isNotNull(), likeness(F.col("_own"), F.col("_next"))).alias("near_next"))
