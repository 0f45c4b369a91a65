"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks of all texts are
sorted and numbered, so that equal blocks, and only those, share an integer
name. Then adjacent names are paired and the distinct pairs sorted and numbered
in turn, until a single name is left for each text: its identity, which no
other text has. Every round halves the names, so a text of n blocks takes
log2(n) rounds, and texts that are done leave the rounds.

Blocks go through one shuffle, after each task has dropped its own repeats.
Their owners then look the name up by a 64-bit digest, so the texts are not
moved again. Blocks whose digest stands for several contents are compared in
full instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import stored, whole_text

#: Bytes of a block.
BLOCK = 16_384


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Number rows in sorted order within their partitions, and keep the numbers."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(``owner``, ``place``, ``blocks``, ``name``) for rows with a ``block``."""
    marked = blocks.withColumn("digest", digest(F.col("block")))
    names = stored(_numbered(marked.select("digest", "block").distinct(), "digest", "block")
                   .select("digest", "name"), "blocks")
    # Kept as a table, so that Spark can split the copies of a frequent block among tasks in the joins.
    found = stored(names.groupBy("digest").agg(F.count(F.lit(1)).alias("contents"), F.min("name").alias("name")),
                   "found")
    narrow = marked.select("owner", "place", "blocks", "digest").distinct()
    unclear = found.where(F.col("contents") > 1)
    if unclear.isEmpty():
        return narrow.join(found, "digest").select("owner", "place", "blocks", "name")
    compared = marked.join(unclear.select("digest"), "digest", "left_semi")
    # Negative numbers keep these names apart from the others.
    full = stored(_numbered(compared.select("block").distinct(), "block")
                  .select("block", (-F.col("name") - 1).alias("name")), "blocks")
    return (narrow.join(found.where(F.col("contents") == 1), "digest").select("owner", "place", "blocks", "name")
            .unionByName(compared.distinct().join(full, "block").select("owner", "place", "blocks", "name")))


def identities(texts: DataFrame, *, block: int = BLOCK,
               digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row (``owner``, ``rounds``, ``name``) for each distinct row of ``texts``
    (``owner``, ``text``); two rows agree in ``rounds`` and ``name`` exactly if
    their texts are equal. An owner has one text."""
    data = F.encode("text", "UTF-8")
    count = F.greatest(F.lit(1), F.ceil(F.length(data) / block)).cast("int")
    pieces = texts.select("owner", F.explode(F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            i.alias("place"), count.alias("blocks"),
            F.substring(data, i * block + 1, F.lit(block)).alias("block")))).alias("piece"))
    named = stored(_name_blocks(pieces.select("owner", "piece.*"), digest), "names")
    rounds, done = 0, []
    while True:
        done.append(named.where(F.col("blocks") == 1).select("owner", F.lit(rounds).alias("rounds"), "name"))
        open_ones = named.where(F.col("blocks") > 1)
        if open_ones.isEmpty():
            break
        pairs = open_ones.groupBy("owner", F.floor(F.col("place") / 2).alias("place"), "blocks").agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("second"))
        pairs = stored(pairs.withColumn("second", F.coalesce("second", F.lit(-1 << 63))), "pairs")
        names = stored(_numbered(pairs.select("first", "second").distinct(), "first", "second"), "names")
        named = stored(pairs.join(names, ["first", "second"]).select(
            "owner", "place", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), "name"), "names")
        rounds += 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def exact_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the documents with identical texts; of each group the one with the
    largest id stays.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows that repeat an
    id and its text count as one document; an id with several texts is a document
    for each. A null id is smaller than any other. An empty table gives an empty
    result, and other columns are ignored.
    """
    text = whole_text(text_column)
    owner = F.struct(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("hash"))
    named = stored(identities(documents.select(owner.alias("owner"), text.alias("text"))), "identities")
    # Kept as a table, so that Spark can split the rows of a large group among tasks in the join.
    groups = stored(named.groupBy("rounds", "name").agg(F.max("owner.id").alias("keep_id"),
                                                        F.count(F.lit(1)).alias("group_size")), "groups")
    return named.join(groups, ["rounds", "name"]).select(
        F.col("owner.id").alias("doc_id"), "keep_id", "group_size",
        F.col("owner.id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("owner.hash")).alias("text_sha256"))


def without_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns. Rows that repeat both the
    id and the text of one that stays are kept with it."""
    staying = exact_duplicates(documents, id_column=id_column, text_column=text_column).where("kept")
    return documents.join(staying, documents[id_column].eqNullSafe(staying["doc_id"])
                          & (F.sha2(F.coalesce(documents[text_column].cast("string"), F.lit("")), 256)
                             == staying["text_sha256"]), "left_semi")
