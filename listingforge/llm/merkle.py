"""Merkle manifest of a dataset, with an inclusion proof for every row.

Every row is hashed into a leaf. The leaves of each group, such as a language, form
a tree in order of their ids, and the roots of the groups form the tree above them.
A proof holds the hashes beside the way from a leaf to the root, so one row can be
checked without the others.

The leaves of a tree are cut into aligned blocks, and each block hashes its own
subtree. The blocks then meet in a butterfly exchange: in every round, ``fanout``
blocks that stand at the same place of neighbouring subtrees swap the roots they
have reached, and each hashes the common ancestor by itself. After the last round
every block knows the root and all hashes beside its way there, so nothing has to be
sent down the tree again. A round moves one small row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.llm.tables import stored
from listingforge.operators.ranking import number_rows

#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of the tree inside a block of leaves.
LEVELS = 10


def leaf(*values: str | Column) -> Column:
    """The hash of a row. Each value is preceded by its length in bytes and a colon,
    and a null is a dash, so different rows never hash the same text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The hash of all hashes in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(nodes: Column, fanout: int) -> Column:
    """Hash every ``fanout`` neighbours; the last ones may be fewer."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(nodes, at, F.lit(fanout)), ""), 256))


def _beside(nodes: Column, own: Column, fanout: int) -> Column:
    """The neighbours that are hashed together with the node at place ``own``."""
    before = own % fanout
    return F.struct(F.array_join(F.slice(nodes, own - before + 1, before), "").alias("left"),
                    F.array_join(F.slice(nodes, own + 2, fanout - 1 - before), "").alias("right"))


def exchanged(members: DataFrame, fanout: int) -> DataFrame:
    """Let the members of each tree find its root and their own ways to it.

    ``members`` has ``tree``, ``seat`` (from 0 without gaps), ``seats`` (how many the tree
    has) and ``node``. Returns ``tree``, ``seat``, ``root`` and ``path``. To give every
    member a partner in each round, trees are filled up with empty seats.
    """
    most = members.agg(F.max("seats")).first()[0] or 1
    widths = [1]
    while widths[-1] < most:
        widths.append(widths[-1] * fanout)
    width = F.coalesce(*[F.when(F.col("seats") <= w, F.lit(w).cast("long")) for w in widths])
    step = F.greatest(F.floor(F.col("width") / fanout), F.lit(1))
    seats = F.when(F.col("seat") < step, F.filter(
        F.sequence("seat", F.col("width") - 1, step), lambda s: (s == F.col("seat")) | (s >= F.col("seats")))
    ).otherwise(F.array("seat"))
    state = (members.withColumn("width", width).withColumn("taken", F.explode(seats))
             .select("tree", F.col("taken").alias("seat"), "seats", "width",
                     F.when(F.col("taken") == F.col("seat"), F.col("node")).alias("node"),
                     F.array().cast("array<struct<left:string,right:string>>").alias("path")))
    for stride in widths[:-1]:
        partners = Window.partitionBy("tree", F.floor(F.col("seat") / (stride * fanout)), F.col("seat") % stride)
        place = F.floor(F.col("seat") / stride) % fanout
        state = state.withColumn("place", place).withColumn(
            "met", F.array_sort(F.collect_list(F.struct("place", "node")).over(partners)))

        def joined(which) -> Column:
            return F.array_join(F.transform(F.filter("met", which), lambda m: m["node"]), "")

        climbing = F.col("width") > stride
        everyone = joined(lambda m: m["node"].isNotNull())
        state = state.select(
            "tree", "seat", "seats", "width",
            F.when(~climbing, F.col("node")).when(everyone != "", F.sha2(everyone, 256)).alias("node"),
            F.when(climbing, F.concat("path", F.array(F.struct(
                joined(lambda m: m["place"] < F.col("place")).alias("left"),
                joined(lambda m: m["place"] > F.col("place")).alias("right"))))).otherwise(F.col("path")).alias("path"))
    return state.where(F.col("seat") < F.col("seats")).select("tree", "seat", F.col("node").alias("root"), "path")


def manifest(documents: DataFrame, *, covered: tuple[str, ...] = COVERED, id_column: str = "doc_id",
             group_column: str = "lang", keep: tuple[str, ...] = (), fanout: int = 2,
             levels: int = LEVELS) -> DataFrame:
    """Hash all rows into one root and prove each of them.

    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof`` and the columns named by ``keep``. A proof is a list of steps
    from the leaf up, each with the joined hashes ``left`` and ``right`` of the node.
    Groups are ordered by their UTF-8 bytes, rows by their id; a null comes first, and
    equal ids are ordered by their leaves. Repeated rows are leaves of their own. An
    empty table gives an empty result, and other columns are ignored. ``levels`` bounds
    what one task holds at once to ``fanout ** levels`` leaves.
    """
    block = fanout ** levels
    rows = stored(documents.select(
        F.col(group_column).alias("group"), F.col(id_column).alias("doc_id"), leaf(*covered).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept")), "leaves")
    numbered, *_ = number_rows(rows, ["group", "doc_id", "leaf"])
    # Kept as a table, so that Spark can broadcast it or split the rows of a large group in the join.
    trees = stored(numbered.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("leaves")),
                   "trees").withColumnRenamed("group", "of")
    place = F.col("position") - F.col("tree")
    blocks = stored(numbered.join(trees, F.col("group").eqNullSafe(F.col("of")))
                    .groupBy("tree", "leaves", F.floor(place / block).alias("seat"))
                    .agg(F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf", "kept"))).alias("rows")),
                    "blocks")

    hashed = blocks.withColumn("level0", F.col("rows.leaf"))
    for level in range(levels):
        nodes = F.col(f"level{level}")
        hashed = hashed.withColumn(f"level{level + 1}", F.when(
            (F.col("leaves") > block) | (F.size(nodes) > 1), _parents(nodes, fanout)).otherwise(nodes))
    ways = stored(exchanged(hashed.select(
        "tree", "seat", F.ceil(F.col("leaves") / block).alias("seats"), F.get(f"level{levels}", 0).alias("node")),
        fanout).withColumnRenamed("root", "subroot"), "ways")

    ordered, groups, _ = number_rows(ways.where(F.col("seat") == 0).select("tree", "subroot"), ["tree"])
    seated = ordered.withColumn("seat", F.col("position") - 1)
    top = exchanged(seated.select(F.lit(0).alias("tree"), "seat", F.lit(groups).cast("long").alias("seats"),
                                  F.col("subroot").alias("node")), fanout)
    above = seated.select("tree", "seat").join(
        top.select("seat", "root", F.col("path").alias("above")), "seat").drop("seat")
    ways = stored(ways.join(above, "tree").select("tree", "seat", "subroot", "root",
                                                  F.concat("path", "above").alias("path")), "ways")

    def steps(place: Column) -> Column:
        own = [F.floor(place / fanout ** level).cast("int") for level in range(levels)]
        return F.filter(F.array(*[
            F.when((F.col("leaves") > block) | (F.size(f"level{level}") > 1), _beside(F.col(f"level{level}"), at, fanout))
            for level, at in enumerate(own)]), lambda s: s.isNotNull())

    proved = hashed.join(ways, ["tree", "seat"]).select("subroot", "root", "path", F.explode(F.transform(
        "rows", lambda row, at: F.struct(row.alias("row"), steps(at).alias("steps")))).alias("proved"))
    return proved.select(
        F.col("proved.row.doc_id").alias("doc_id"), F.col("proved.row.leaf").alias("leaf"), "subroot", "root",
        F.concat("proved.steps", "path").alias("proof"), *[F.col(f"proved.row.kept.{c}").alias(c) for c in keep])


def audited(documents: DataFrame, delivered: str, **options) -> DataFrame:
    """Check delivered rows against the manifest of the original ones.

    The column ``delivered`` holds the leaf of what was delivered for each row, by
    :func:`leaf`. Returns one row per input row: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` (where the delivered leaf leads to) and ``verified``.
    Takes the options of :func:`manifest`, which also says how odd rows are treated.
    """
    found = manifest(documents, keep=(delivered,), **options)
    return (found.withColumn("folded_root", folded(F.col(delivered), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
