"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are sorted by length and cut into buckets. For a query, the k-th best
product so far and a bucket's greatest length give the least cosine that a vector
there must reach. If that is above 1, the bucket and all shorter ones are done. If
it is high, the query's largest coordinates tell which vectors can reach it;
otherwise vectors that are too short are left out. The rest is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are sent to every task at once, and vectors in a bucket.
QUERY_BLOCK = 4096
_BUCKET = 1024
#: From this cosine on, coordinates prune better than lengths.
_STEEP = 0.3


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with all rows of other ids.

    Components are first turned into floor(scale * component). Returns ``query_id``,
    ``rank`` (from 1), the id and ``score``; equal scores go to the smaller id, and
    there are fewer rows if there are fewer vectors. Vectors that are null, empty or
    hold a null or non-finite component take no part; those of another number of
    components don't meet. Queries, the rows where ``is_query`` holds, are taken
    some thousand at a time, so there may be any number. Ids should be unique.
    """
    spark = vectors.sparkSession
    parts = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.transform(vector_column, lambda x: x.cast("double")).alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = parts.where(whole & (F.size("v") > 0)).select(
        "id", "asks", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    asked = parts.where("asks")
    blocks = -(-asked.count() // QUERY_BLOCK)
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sorted_ = parts.select("id", "v", length.alias("length")).repartitionByRange(F.desc("length")).sortWithinPartitions(
        F.desc("length"))
    schema = "query_id long, id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "v").collect()
        queries = spark.sparkContext.broadcast([(row.id, np.array(row.v)) for row in own])
        found = found.union(sorted_.mapInArrow(_searcher(queries, k), schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _searcher(queries, k: int):
    def run(batches):
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in queries.value]
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            flat, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for low in range(0, len(rows), _BUCKET):
                    at = rows[low:low + _BUCKET]
                    bucket = _Bucket(ids[at], flat[starts[at][:, None] + np.arange(size)])
                    for i, (query_id, query) in enumerate(queries.value):
                        if len(query) == size:
                            best[i] = bucket.search(query_id, query, *best[i], k)
        for (query_id, _), (scores, ids) in zip(queries.value, best, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids),
                                                  pa.array(scores.astype(np.int64))], names=["query_id", "id", "score"])
    return run


class _Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors ** 2).sum(1))
        self.unit = np.ascontiguousarray((vectors / np.maximum(self.lengths, 1e-300)[:, None]).T)

    def search(self, query_id: int, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of those given and this bucket's."""
        chosen = np.arange(len(self.ids))
        if len(scores) == k:
            length, least = np.sqrt(query @ query), scores[-1]
            reach = length * self.lengths[0]
            if least > reach * (1 + 1e-9):
                return scores, ids
            cosine = least / reach * (1 - 1e-9) - 1e-12 if reach else -1.0
            if cosine >= _STEEP:
                chosen = self._near(query / length, cosine)
            elif least > 0:
                chosen = chosen[self.lengths * length * (1 + 1e-9) >= least]
        chosen = chosen[self.ids[chosen] != query_id]
        if not len(chosen):
            return scores, ids
        scores = np.concatenate([scores, self.vectors[chosen] @ query])
        ids = np.concatenate([ids, self.ids[chosen]])
        order = np.lexsort((ids, -scores))[:k]
        return scores[order], ids[order]

    def _near(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors whose coordinates allow this cosine with a query of length 1.

        With angles a between query and axis and b for the cosine, a vector's own
        angle to the axis lies between a - b and a + b.
        """
        held, most = np.ones(len(self.ids), bool), np.arccos(min(cosine, 1.0))
        for f in np.argsort(-np.abs(query))[:4]:
            angle = np.arccos(min(abs(query[f]), 1.0))
            along = self.unit[f] * np.sign(query[f])
            held &= (along >= np.cos(angle + most) - 1e-9) & (along <= np.cos(max(angle - most, 0.0)) + 1e-9)
        return np.flatnonzero(held)
