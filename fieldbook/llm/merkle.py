"""Merkle trees over a dataset: a root that pins all rows, and a proof for each row.

Each group of rows (a source) has a tree of its own, and the groups' roots form one
more tree. Proofs come from a butterfly exchange: in each round, rows at the same
place of up to 16 neighbouring subtrees swap the roots that they have reached, and
each hashes the common ancestor for itself. So every row ends with its siblings on
all levels and the root, and nothing has to travel back down.

The first rounds take place inside aligned blocks of rows, which lie in one
partition. Later rounds swap one row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import written

#: Nodes below one parent are 2 ** _BITS = 16, and a block is a subtree of so many levels.
_BITS, _LEVELS = 4, 3
_NO_STEPS = "cast(array() as array<struct<place: int, siblings: array<string>>>)"


def digest(nodes: Column) -> Column:
    """Lower-case hex SHA-256 of an array of texts, joined."""
    return F.sha2(F.array_join(nodes, ""), 256)


def leaf(*columns: Column) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the value as text, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof of :func:`manifest`."""
    return F.aggregate(proof, node, lambda own, step: digest(F.concat(
        F.slice(step["siblings"], 1, step["place"]), F.array(own), F.slice(step["siblings"], step["place"] + 1, 1 << _BITS))))


def _ordered(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in the order of their tree and its ``size``; no tree is gathered for that."""
    ranged = written(leaves, "leaves").repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    # Rows of one part are numbered without gaps, starting at part * 2 ** 33.
    ranged = written(ranged.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves").withColumn(
        "part", F.shiftright("number", 33))
    runs = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("count"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part")) - F.col("count")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size"))
    return ranged.join(written(runs, "leaf-runs"), ["tree", "part"]).select(
        "tree", "key", "keep", "leaf", "size", (F.col("number") + F.col("shift")).alias("place"))


def _exchange(nodes: DataFrame, level: int, *within: str) -> DataFrame:
    """One round among ``count`` nodes, which stand at ``place``: adds a step to ``proof`` and moves ``node`` up.

    Trees that have come down to one node stay as they are.
    """
    span = 1 << _BITS * level
    grows, own = F.col("count") > span, F.col("place").bitwiseAND(span - 1)
    subtree = F.shiftright("place", _BITS * level)
    # The last subtree may have fewer members than its neighbours; these then answer for the missing ones in turn.
    members = F.least(F.lit(span), F.col("count") - subtree * span)
    slots = F.when(grows, F.sequence(own, F.lit(span - 1).cast("long"), members)).otherwise(F.array(own))
    sent = nodes.select("*", own.alias("_own"), subtree.alias("_subtree"), F.explode(slots).alias("_slot"))
    partners = Window.partitionBy(*within, F.shiftright("_subtree", _BITS), "_slot")
    met = F.array_sort(F.collect_list(F.struct("_subtree", "node")).over(partners))["node"]
    at = F.col("_subtree").bitwiseAND((1 << _BITS) - 1).cast("int")
    step = F.struct(at.alias("place"), F.concat(F.slice("_met", 1, at), F.slice("_met", at + 2, 1 << _BITS)).alias("siblings"))
    return sent.withColumn("_met", met).where("_slot = _own").withColumns({
        "node": F.when(grows, digest(F.col("_met"))).otherwise(F.col("node")),
        "proof": F.when(grows, F.concat("proof", F.array(step))).otherwise(F.col("proof"))}).drop("_own", "_subtree", "_slot", "_met")


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their ``block`` and the ``proof`` inside it, and for each block the root and the ``upper`` proof."""
    rows = _ordered(leaves).withColumns({
        "block": F.shiftright("place", _BITS * _LEVELS), "count": F.col("size"), "node": F.col("leaf"), "proof": F.expr(_NO_STEPS)})
    for level in range(_LEVELS):
        rows = _exchange(rows.repartition("tree", "block") if not level else rows, level, "tree", "block")
    blocks = rows.where(F.col("place").bitwiseAND((1 << _BITS * _LEVELS) - 1) == 0).select(
        "tree", "block", F.col("block").alias("place"), "node", F.expr(_NO_STEPS).alias("proof"),
        (F.shiftright(F.col("size") - 1, _BITS * _LEVELS) + 1).alias("count"))
    blocks = written(blocks, "subtrees")
    most, level = blocks.agg(F.max("count")).first()[0] or 0, 0
    while most > 1 << _BITS * level:
        blocks = _exchange(blocks, level, "tree")
        level += 1
    return rows, blocks.select("tree", "block", F.col("node").alias("top"), F.col("proof").alias("upper"))


def manifest(rows: DataFrame, columns: tuple[str, ...], id_column: str = "doc_id", group_column: str = "source",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id, the columns in ``keep``, its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``columns``. In each group, null being one too, leaves
    stand in order of their ids, null first; equal ids in order of their leaves. Up to
    16 consecutive nodes have one parent, until one node is left: the ``subroot``, with
    one row the leaf itself. Subroots in order of their groups lead to ``root`` in the
    same way. ``proof`` has a step for each level: the siblings from left to right, and
    how many of them stand before the row's own node. No rows give no result. ``keep``
    may have any names but those of the result.
    """
    leaves = rows.select(F.struct(F.col(group_column).alias("of")).alias("tree"), F.struct(F.col(id_column).alias("id")).alias("key"),
                         leaf(*map(F.col, columns)).alias("leaf"), F.struct(id_column, *keep).alias("keep"))
    lower, blocks = _trees(leaves)
    blocks = written(blocks, "group-trees")
    roots = blocks.where("block = 0").select(
        F.struct(F.lit(0).alias("of")).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.lit(0).alias("keep"))
    groups, above = _trees(roots)
    groups = groups.join(above, ["tree", "block"]).select(
        F.col("key").alias("tree"), F.col("top").alias("root"), F.concat("proof", "upper").alias("last"))
    blocks = written(blocks.join(groups, "tree").select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("upper", "last").alias("upper")),
                     "upper-proofs")
    return lower.join(blocks, ["tree", "block"]).select("keep.*", "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"))
