"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) can reach: ``node``, ``component``.

    Edges are rewired towards smaller nodes until every node hangs on its
    component's smallest one; the number of turns grows with the logarithm of the
    component's size. Each turn is written under the checkpoint folder, so a lost
    executor costs one turn.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")
    kept = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn, before = 0, None
    while True:
        kept.write.parquet(f"{folder}/{turn}")
        kept = spark.read.parquet(f"{folder}/{turn}")
        now = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return kept.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                kept.select("b", "b")).distinct()
        # All larger neighbours of a node move to its smallest neighbour, then all smaller ones.
        both = kept.union(kept.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        kept = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = kept.groupBy("a").agg(F.min("b").alias("m"))
        moved = kept.join(least, "a")
        kept = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(
            least.select("a", "m")).distinct()
        turn, before = turn + 1, now
