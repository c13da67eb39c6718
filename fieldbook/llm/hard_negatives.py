"""Hard negatives for contrastive training: the best-scoring rows of other labels, within a window below each positive.

Scores are exact inner products of whole numbers, found with fast float32 matrix
products: components are reduced modulo several small primes, so that no sum
outgrows the 24 bits of a float32, and the remainders of a product give the signed
score back (Chinese remainder theorem, in a mixed radix of the primes).

Rows travel in packs. Every pack of anchors meets every pack of rows, first for the
positives, then for the negatives whose scores lie in a window. Both sides are dealt
to a grid of cells, so neither has to fit in one task or on the driver, and each
cell passes on the best rows alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import written

#: Rows in a pack, anchors in a pack, and packs of each side in a cell of the grid.
_ROWS, _ANCHORS, _SIDE = 1024, 512, 32
#: Stands for no score; its negative is a 64-bit number too.
_NONE = 1 - (1 << 63)


def small_primes(largest_score: int) -> list[int]:
    """Primes below 256, largest first, whose product tells all scores up to this size apart."""
    found, candidate = [], 255
    while prod(found) <= 2 * min(largest_score, 1 << 63) + 1:
        if all(candidate % d for d in range(3, 16, 2)):
            found.append(candidate)
        candidate -= 2
    return found


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -prime / 2 to prime / 2."""
    rest = np.fmod(values, prime)
    return rest - prime * np.rint(rest / prime)


def residue_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact ``a @ b.T`` of whole numbers, from float32 products modulo each prime."""
    digits: list[np.ndarray] = []
    out, weight = np.zeros((len(a), len(b)), np.int64), 1
    for i, prime in enumerate(primes):
        x, y = (_balanced(v, prime).astype(np.float32) for v in (a, b))
        step = (1 << 24) // (prime // 2) ** 2
        rest = np.zeros((len(a), len(b)), np.float32)
        for low in range(0, a.shape[1], step):
            rest = _balanced(rest + _balanced(x[:, low:low + step] @ y[:, low:low + step].T, prime), prime)
        # What the digits so far don't explain gives the next one.
        for digit, factor in zip(digits, (prod(primes[:k]) % prime for k in range(i)), strict=True):
            rest = _balanced(rest - digit * factor, prime)
        digit = _balanced(rest * pow(prod(primes[:i]), -1, prime), prime)
        digits.append(digit)
        out += digit.astype(np.int64) * np.int64(weight)
        weight = (weight * prime + (1 << 63)) % (1 << 64) - (1 << 63)
    return out


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of equal ``width`` side by side; the lists ``v`` and ``bars`` are joined."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lists, bars = batch.columns
            starts, widths = lists.offsets.to_numpy()[:-1], np.diff(lists.offsets.to_numpy())
            flat, bars = lists.values.to_numpy(), bars.flatten().to_numpy().reshape(batch.num_rows, -1)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                for at in np.split(own, range(size, len(own), size)):
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()), "ids": [ids.to_numpy()[at]], "labels": [labels.to_numpy()[at]],
                        "vectors": [flat[starts[at][:, None] + np.arange(width)].reshape(-1)], "bars": [bars[at].reshape(-1)]})

    return rows.select("id", "label", "v", "bars").mapInArrow(
        pack, "width int, ids array<long>, labels array<long>, vectors array<double>, bars array<long>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores of each line, with their ids; equal scores go to smaller ids."""
    if scores.shape[1] > 4 * k:
        edge = -np.partition(-scores, k - 1, 1)[:, k - 1:k]
        # Columns that hold none of the best of any line are left out before sorting.
        some = ((scores >= edge) & (scores != _NONE)).any(0)
        scores, ids = scores[:, some], ids[:, some]
    order = np.lexsort((ids, -scores), 1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(anchors: DataFrame, rows: DataFrame, primes: list[int], k: int, allowed: Callable[..., np.ndarray]) -> DataFrame:
    """For each anchor and each of its ``bars``, the ``k`` best rows of other ids that are ``allowed``.

    ``bar`` tells which one (from 0), ``rank`` the order (from 1).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: column[i].values.to_numpy() if pa.types.is_list(column.type) else column[i].as_py()
                        for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                if pair["cell"] != cell:
                    yield from found(best)
                    cell, best = pair["cell"], {}
                asked, ids, width = pair["a_ids"], pair["ids"], pair["width"]
                scores = residue_products(pair["a_vectors"].reshape(-1, width), pair["vectors"].reshape(-1, width), primes)
                same = pair["a_labels"][:, None] == pair["labels"]
                for bar, level in enumerate(pair["a_bars"].reshape(len(asked), -1).T):
                    held = np.where((asked[:, None] != ids) & allowed(same, scores, level[:, None]), scores, _NONE)
                    new = _best(held, np.broadcast_to(ids, held.shape), k)
                    if (old := best.get((asked[0], bar))) is not None:
                        new = _best(*(np.concatenate(parts, 1) for parts in zip(old[1:], new, strict=True)), k)
                    best[asked[0], bar] = (asked, *new)
        yield from found(best)

    def found(best: dict) -> Iterator[pa.RecordBatch]:
        for (_, bar), (asked, scores, ids) in best.items():
            line, column = np.nonzero(scores != _NONE)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": asked[line], "bar": np.full(len(line), bar, np.int32), "id": ids[line, column], "score": scores[line, column]})

    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    across, down = max(parts, rows.count() // _SIDE), 1 + anchors.count() // _SIDE
    # Every pack of rows goes to one column of the grid, every pack of anchors to one line.
    place = lambda n: F.pmod(F.xxhash64("ids", "width"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = anchors.select("width", place(down).alias("line"), every(across).alias("column"), *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "bars")])
    held = rows.select("width", place(across).alias("column"), every(down).alias("line"), "ids", "labels", "vectors")
    # A merge join brings the pairs of each cell one after the other, so that the cell passes on its best rows once.
    pairs = held.join(asked.hint("merge"), ["column", "line", "width"]).withColumn("cell", F.concat_ws(":", "column", "line", "width")).drop("column", "line")
    first = Window.partitionBy("anchor_id", "bar").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(run, "anchor_id long, bar int, id long, score long").withColumn(
        "rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: float = 256.0, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """Each anchor's best ``positives`` of its own label, and for each of them the best ``negatives`` of other labels.

    Components are first turned into floor(scale * component), and a score is the
    inner product of two rows, which must fit in 64 bits. The score of a negative lies
    between the two percentages ``window`` of its positive's. Equal scores go to
    smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores; there are fewer rows where fewer qualify.

    Rows with a null id or label, or a vector that is null, empty or holds a null or
    non-finite component, take no part. Rows of one id count once, with the smallest
    label and vector. Vectors of different widths don't meet.
    """
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
                           F.col(label_column).cast("long").alias("label"), F.transform(vector_column, lambda x: x.cast("double")).alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = named.where("id is not null and label is not null and size(v) > 0").where(whole).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    rows = written(rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*"), "whole-vectors")
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0.0
    primes = small_primes(int(min(longest * 1.000001, 2.0 ** 63)) + 1)

    bars = lambda *levels: F.array(*levels).cast("array<long>").alias("bars")
    packs = written(_packed(rows.select("*", bars()), _ROWS), "vector-packs")
    anchors = rows.where("asks")
    asked = written(_packed(anchors.select("*", bars(F.lit(0))), _ANCHORS), "anchor-packs")
    near = written(_search(asked, packs, primes, positives, lambda same, scores, level: same), "positives")

    scored = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    levels = [F.coalesce(F.try_element_at("scores", F.lit(rank)), F.lit(_NONE)) for rank in range(1, positives + 1)]
    low, high = window
    asked = written(_packed(anchors.join(scored, F.col("id") == F.col("anchor_id")).select("id", "label", "v", bars(*levels)), _ANCHORS), "anchor-packs")
    hard = _search(asked, packs, primes, negatives, lambda same, scores, level: (
        ~same & (level != _NONE) & (low * level <= 100 * scores) & (100 * scores <= high * level)))
    known = near.select("anchor_id", (F.col("rank") - 1).alias("bar"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(known, ["anchor_id", "bar"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
