"""Merkle manifests: one digest for a whole table, and a short proof for every row of it.

The rows of a group, in order, are the leaves of the group's tree.  Level by level, every
``FANOUT`` neighbours become the digest of their digests, until one node is left.  The
groups' last nodes are the leaves of one more tree, whose last node stands for the table.
A row with its proof shows that it belongs to the table without reading any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.disk import finished_shuffles_removed
from reelstats.operators.ordering import with_global_position
from reelstats.operators.skew import join_dimension
from reelstats.workspace import new_run_dir

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so no two rows read the same.

    A null is told from an empty text.
    """
    texts = [v.cast("string") for v in values]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(p, F.lit("-")) for p in parts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The table's digest as a row's digest and its proof give it."""
    return F.aggregate(proof, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)


def _first_of_run(pos: Column, slot: int, fanout: int) -> Column:
    """Where the first sibling of the node at ``pos``, which is in ``slot``, stands."""
    return pos.bitwiseXOR(F.lit(1)) if fanout == 2 else pos - slot


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The level above: each first sibling joined with the others, which are looked up by position."""
    nodes = nodes.where("nodes > 1")
    slot = F.pmod("pos", F.lit(fanout))
    firsts = nodes.where(slot == 0).select("tree", "pos", "nodes", F.col("digest").alias("digest_0"))
    for shift in range(1, fanout):
        siblings = nodes.where(slot == shift).select(
            "tree", _first_of_run(F.col("pos"), shift, fanout).alias("pos"), F.col("digest").alias(f"digest_{shift}")
        )
        firsts = firsts.join(siblings, ["tree", "pos"], "left")
    run = F.array_compact(F.array(*(f"digest_{s}" for s in range(fanout))))
    return firsts.select(
        "tree",
        F.floor(F.col("pos") / fanout).alias("pos"),
        F.ceil(F.col("nodes") / fanout).alias("nodes"),
        F.sha2(F.concat_ws("", run), 256).alias("digest"),
        run.alias("run"),
    )


def _with_path(nodes: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """Add each node's siblings on the way up: its own, then those of the nodes above."""
    above = above.select("tree", F.col("pos").alias("up"), F.col("run").alias("siblings"), F.col("path").alias("rest"))
    slot = F.pmod("pos", F.lit(fanout)).cast("int")
    step = F.struct(
        F.concat_ws("", F.slice("siblings", F.lit(1), slot)).alias("before"),
        F.concat_ws("", F.slice("siblings", slot + 2, F.lit(fanout))).alias("after"),
    )
    path = F.when(F.col("rest").isNull(), _no_path()).otherwise(F.concat(F.array(step), F.col("rest")))
    return (
        nodes.withColumn("up", F.floor(F.col("pos") / fanout))
        .join(above, ["tree", "up"], "left")
        .withColumn("path", path)
        .drop("up", "siblings", "rest")
    )


def _no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _trees(leaves: DataFrame, order: Sequence[str], fanout: int) -> tuple[DataFrame, DataFrame]:
    """(leaves with their path inside their tree, last digest of every tree).

    ``leaves`` has tree (never null), digest and any other columns; ``order`` sorts the
    leaves of a tree.  A level is saved before the next one is built from it.
    """
    spark = leaves.sparkSession
    folder = new_run_dir(spark, "merkle")
    placed = with_global_position(leaves, ["tree", *order, "digest"])
    sizes = placed.groupBy("tree").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("nodes"))
    placed = join_dimension(placed, sizes, "tree").withColumn("pos", F.col("pos") - F.col("first")).drop("first")

    def saved(nodes: DataFrame, name: str) -> DataFrame:
        with finished_shuffles_removed(spark):
            nodes.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    levels = [saved(placed.select("tree", "pos", "nodes", "digest"), "level-0")]
    tops = levels[0].where("nodes = 1").select("tree", "digest")
    most = levels[0].agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        levels.append(saved(_parents(levels[-1], fanout), f"level-{len(levels)}"))
        tops = tops.union(levels[-1].where("nodes = 1").select("tree", "digest"))
        most = -(-most // fanout)
    if len(levels) == 1:
        return placed.withColumn("path", _no_path()), tops
    above = levels[-1].withColumn("path", _no_path())
    for number in range(len(levels) - 2, 0, -1):
        above = saved(_with_path(levels[number], above, fanout), f"path-{number}")
    return _with_path(placed, above, fanout), tops


def manifest(rows: DataFrame, tree: str, order: Sequence[str], digest: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their ``digest``.

    ``tree`` names the column whose values get a tree each (null is a value and comes
    first) and ``order`` those that sort a tree's rows; rows that tie are ordered by digest,
    and repeated rows are leaves of their own.  ``proof`` lists, from the row's level up to
    the root, the digests before and after the row's own node.  A lone row is its tree's
    subroot, a lone subroot the root.  An empty table gives no row.  Other columns stay;
    those called subroot, root or proof are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A mark before every value keeps null apart from the empty text, and first.
    name = F.when(F.col(tree).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    keys = [f"order_{i}" for i in range(len(order))]
    leaves = rows.select(
        name.alias("tree"),
        *(F.col(c).alias(k) for c, k in zip(order, keys)),
        F.col(digest).alias("digest"),
        F.struct(*kept).alias("row"),
    )
    leaves, subroots = _trees(leaves, keys, fanout)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups, root = _trees(groups, ["group"], fanout)
    groups = groups.join(F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("rest")
    )
    return join_dimension(leaves, groups, "tree").select(
        "row.*", "subroot", "root", F.concat("path", "rest").alias("proof")
    )
