"""Gradient-boosted regression trees, many models at a time.

Models that learn from the same panel under other weights, labels or encodings share
every scan: one pass over the binned rows adds up the errors by model, node, feature
and bin, a shuffle brings the sums of each node together, and its best split comes
back. So twenty models take as many Spark jobs as one. Only splits reach the driver.
Binned rows are stored in blocks that numpy reads as they are, column by column. A pass
is short, and there are many: blocks stay in memory between them as far as there is room.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import written

BINS = 128
#: Trees after which the rows are stored anew with what is left of their errors.
_STORE_AFTER = 8
#: Rows that a node needs on both sides of a split, and the weight that draws leaves towards 0.
_LEAST, _SMOOTH = 2.0, 0.1


@dataclass(frozen=True)
class Trees:
    """A boosted model: complete binary trees, one line each, with their nodes level by level.

    A row goes right when low < value <= high for the node's ``column``. ``leaf`` holds
    the lowest level's values, ``cover`` the weight of the training rows in every node,
    leaves last, and ``gain`` how much of the squared error each split explained.
    """

    start: float
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        return np.stack([_walk(x, *tree) for tree in zip(self.column, self.low, self.high, strict=True)], 1) if len(self.column) else \
            np.zeros((len(x), 0), int)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.start + np.take_along_axis(self.leaf, self.leaves(x).T, 1).sum(0)

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, float]:
        """How much each column adds to each row's prediction, and what is expected without knowing any.

        These are Shapley values, where each category of a column takes part on its own.
        Without knowing what a split asks for, a row follows both branches, by the weight
        of the training rows that took each.
        """
        added, expected = np.zeros(x.shape), self.start
        depth = self.leaf.shape[1].bit_length() - 1
        for column, low, high, leaf, cover in zip(self.column, self.low, self.high, self.leaf, self.cover, strict=True):
            for end in np.flatnonzero(cover[-len(leaf):]):
                known: dict[tuple, tuple] = {}
                node = end + len(column)
                for _ in range(depth):
                    right, node, child = node % 2 == 0, (node - 1) // 2, node
                    if np.isinf(low[node]):
                        continue  # no split: all rows go left
                    c = column[node]
                    goes = (x[:, c] > low[node]) & (x[:, c] <= high[node])
                    # Only a split on a category has an upper end.
                    asked = (c, high[node])
                    follows, share = known.get(asked, (True, 1.0))
                    known[asked] = follows & (goes == right), share * cover[child] / cover[node]
                expected += leaf[end] * math.prod(share for _, share in known.values())
                for asked, (follows, share) in known.items():
                    others = [v for k, v in known.items() if k != asked]
                    added[:, asked[0]] += leaf[end] * (follows - share) * _mean_over_orders(others, len(x))
        return added, expected


def _mean_over_orders(others: list[tuple[np.ndarray, float]], rows: int) -> np.ndarray:
    """How likely a row comes by all ``others``, each known or not, when they become known in random order around one more."""
    # ways[k]: the sum over all choices of k known ones.
    ways = [np.ones(rows)]
    for follows, share in others:
        ways = [a * share + b * follows for a, b in zip([*ways, 0.0], [0.0, *ways], strict=True)]
    return sum(way / ((len(others) + 1) * math.comb(len(others), k)) for k, way in enumerate(ways))


def _walk(x: np.ndarray, column: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where each row ends on the level below the given nodes."""
    node, rows = np.zeros(len(x), int), np.arange(len(x))
    while node.size and node[0] < len(column):
        value = x[rows, column[node]]
        node = 2 * node + 1 + ((value > low[node]) & (value <= high[node]))
    return node - len(column)


#: Values that stand for all rows of a column in each part of the input when bins are chosen, and rows in a part.
_POINTS, _PART_ROWS = 10_000, 1 << 18


def bin_edges(rows: DataFrame, width: int, categories: set[int]) -> dict[int, list[np.ndarray]]:
    """For each ``set`` of rows and column of ``x``, the bounds between bins; a category is a bin of its own.

    Parts of the input are sorted on their own, and evenly spaced values of each go on.
    """
    numbers = [c for c in range(width) if c not in categories]
    points = rows.select(F.col("set").cast("int"), "x").mapInArrow(_points(numbers), "set int, column int, weight double, points binary")
    found = points.groupBy("set", "column").applyInArrow(_bounds_of_points, "set int, column int, bounds array<double>").collect()
    bounds = {(r["set"], r["column"]): np.unique(r["bounds"]) for r in found}
    sets = {own for own, _ in bounds} if numbers else {r["set"] for r in rows.select("set").distinct().collect()}
    return {own: [np.arange(BINS - 1.0) if c in categories else bounds[own, c] for c in range(width)] for own in sets}


def _points(columns: list[int]):
    def chosen(own: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(parts), 0)
        if len(values) > _POINTS:
            values, weight = values[((np.arange(_POINTS) + 0.5) * len(values) / _POINTS).astype(int)], len(values) / _POINTS
        else:
            weight = 1.0
        n = len(columns)
        return pa.RecordBatch.from_pydict({"set": pa.array([own] * n, pa.int32()), "column": pa.array(columns, pa.int32()), "weight": [weight] * n,
                                           "points": [column.tobytes() for column in values.T]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            sets, x = batch.column(0).to_numpy(), _matrix(batch.column(1))[:, columns]
            for own in np.unique(sets).tolist():
                parts = waiting.setdefault(own, [])
                parts.append(x[sets == own])
                if sum(map(len, parts)) >= _PART_ROWS:
                    yield chosen(own, waiting.pop(own))
        for own, parts in waiting.items():
            yield chosen(own, parts)
    return run


def _bounds_of_points(table: pa.Table) -> pa.Table:
    parts = [np.frombuffer(points) for points in table.column("points").to_pylist()]
    values, weights = np.concatenate(parts), np.repeat(table.column("weight").to_numpy(), list(map(len, parts)))
    order = np.argsort(values, kind="stable")
    reached = weights[order].cumsum()
    # Bins are finer at both ends, where few rows have far larger values than most.
    shares = (1 - np.cos(np.pi * np.arange(1, BINS) / BINS)) / 2
    bounds = values[order][np.searchsorted(reached, shares * reached[-1])]
    return table.select(["set", "column"]).slice(0, 1).append_column("bounds", pa.array([bounds.tolist()]))


def fit_together(rows: DataFrame, categories: set[int], trees: int = 25, depth: int = 5, rate: float = 0.3) -> dict[int, list[Trees]]:
    """One model for each ``set`` of rows and each of their weights, fitted to ``y`` by least squares.

    ``rows`` has ``set`` (int), ``x`` (the features, without nulls), ``y`` and ``weights``
    (one for each model, 0 leaves a row out). Columns of ``x`` in ``categories`` hold
    numbers from 0 and are split by equality; the numbers from 127 on share a bin. The first
    tree counts in full, the others by ``rate``. A set without rows gets no model.
    """
    width, members = (rows.select(F.max(F.size("x")), F.max(F.size("weights"))).first())
    if not width:
        return {}
    edges = bin_edges(rows, width, categories)
    weight = [F.col("weights")[member] for member in range(members)]
    means = rows.groupBy("set").agg(F.array(*[F.try_divide(F.sum(w * F.col("y")), F.sum(w)) for w in weight]).alias("means")).collect()
    start = {(r["set"], member): mean or 0.0 for r in means for member, mean in enumerate(r["means"])}
    made = {key: [] for key in start}

    stored = written(rows.select(F.col("set").cast("int"), "x", F.col("y").cast("double"), F.col("weights").cast("array<double>")).mapInArrow(
        _packed(edges, start), _BLOCKS), "binned-rows")
    blocks, pending = _in_memory(stored), 0
    for turn in range(trees):
        for key in made:
            nodes = 2 ** depth - 1
            made[key].append((np.zeros(nodes, int), np.full(nodes, 255), np.full(nodes, 255), np.zeros(nodes + 1), np.zeros(2 * nodes + 1), np.zeros(nodes)))
        for level in range(depth):
            recent = {key: own[-pending - 1:] for key, own in made.items()}
            sums = blocks.mapPartitions(_node_sums(recent, level)).reduceByKey(np.add, min(len(made), blocks.getNumPartitions()))
            for key, best in sums.mapValues(_best_splits(categories)).collect():
                column, low, high, leaf, cover, gain = made[key][-1]
                own = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                column[own], low[own], high[own], cover[own], gain[own] = best[:5]
                if level == depth - 1:
                    right_weight, left, right = best[5:]
                    leaf[::2], leaf[1::2] = ((rate if turn else 1.0) * side for side in (left, right))
                    cover[nodes::2], cover[nodes + 1::2] = cover[own] - right_weight, right_weight
        pending += 1
        if pending == _STORE_AFTER and turn < trees - 1:
            recent = {key: own[-pending:] for key, own in made.items()}
            stored, pending = written(stored.mapInArrow(_scored(recent), _BLOCKS), "binned-rows"), 0
            blocks.unpersist()
            blocks = _in_memory(stored)
    blocks.unpersist()
    models = {s: [] for s in sorted(edges)}
    for (s, member), own in sorted(made.items()):
        column, low, high, *others = (np.array(part) for part in zip(*own, strict=True))
        low, high = (_bounds(column, b, edges[s], categories) for b in (low, high))
        models[s].append(Trees(start[s, member], column, low, high, *others))
    return models


def _bounds(column: np.ndarray, b: np.ndarray, edges: list[np.ndarray], categories: set[int]) -> np.ndarray:
    """The values that bins stand for."""
    value = lambda c, i: i if c in categories else edges[c][i] if i < len(edges[c]) else np.inf
    return np.vectorize(value, otypes=[float])(column, b)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


#: Rows of one model that are stored together: their bins column by column, what the model still misses of their
#: labels, and their weights (empty if all are 1).
_BLOCKS = "set int, member int, bins binary, errors binary, weights binary"
_BLOCK_ROWS = 1 << 16


def _packed(edges: dict[int, list[np.ndarray]], start: dict[tuple[int, int], float]):
    """Deals rows to blocks, one for each model that learns from them."""
    def blocks(own: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        bins, y, weights = (np.concatenate(part) for part in zip(*parts, strict=True))
        for member, weight in enumerate(weights.T):
            used = weight > 0
            if used.any():
                own_weights = b"" if (weight[used] == 1).all() else weight[used].tobytes()
                values = own, member, bins[used].T.tobytes(), (y[used] - start[own, member]).tobytes(), own_weights
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                                                 names=["set", "member", "bins", "errors", "weights"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            sets, x, y, weights = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy(), _matrix(batch.column(3))
            for own in np.unique(sets).tolist():
                at = sets == own
                bins = np.stack([np.searchsorted(bounds, x[at, c]).astype(np.uint8) for c, bounds in enumerate(edges[own])], 1)
                parts = waiting.setdefault(own, [])
                parts.append((bins, y[at], weights[at]))
                if sum(len(part[1]) for part in parts) >= _BLOCK_ROWS:
                    yield from blocks(own, waiting.pop(own))
        for own, parts in waiting.items():
            yield from blocks(own, parts)
    return run


def _in_memory(stored: DataFrame) -> RDD:
    """The blocks as tuples. Those without room in memory are read from ``stored`` in every pass, so they take no more disk."""
    return stored.rdd.map(tuple).persist(StorageLevel.MEMORY_ONLY)


def _unpacked(bins, errors, weights) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The bins of a block by column, its errors, and its weights (or none)."""
    errors = np.frombuffer(errors)
    return np.frombuffer(bins, np.uint8).reshape(-1, len(errors)), errors, np.frombuffer(weights) if len(weights) else None


def _place(bins: np.ndarray, column: np.ndarray, low: np.ndarray, high: np.ndarray, levels: int) -> np.ndarray:
    """Where each row of a block stands after so many levels of a tree; every split is compared with a whole column of bins."""
    node = np.zeros(bins.shape[1], np.uint8)
    # With numpy's own integers, comparisons would first turn every column of bytes into one of int64.
    column, low, high = (part[:2 ** levels - 1].tolist() for part in (column, low, high))
    for level in range(levels):
        right = np.zeros(len(node), bool)
        for own in range(2 ** level):
            split = 2 ** level - 1 + own
            if low[split] < BINS:
                value = bins[column[split]]
                goes = value > low[split]
                if high[split] < BINS:
                    goes &= value <= high[split]
                right |= goes & (node == own)
        node = 2 * node + right
    return node


def _missing(bins: np.ndarray, errors: np.ndarray, done: list[tuple]) -> np.ndarray:
    """What is left of the errors after these trees."""
    for column, low, high, leaf, *_ in done:
        errors = errors - leaf[_place(bins, column, low, high, len(leaf).bit_length() - 1)]
    return errors


def _node_sums(recent: dict, level: int):
    """Adds up errors and weights of the rows of a task by model, column, node and bin."""
    def run(blocks: Iterator[tuple]) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
        size, total = 2 ** level * BINS, {}
        for own, member, *parts in blocks:
            (bins, errors, weights), (*done, now) = _unpacked(*parts), recent[own, member]
            errors = _missing(bins, errors, done)
            if weights is not None:
                errors = errors * weights
            first = _place(bins, *now[:3], level).astype(int) * BINS
            sums = total.setdefault((own, member), np.zeros((2, len(bins), size)))
            for c, column in enumerate(bins):
                at = first + column
                sums[0, c] += np.bincount(at, errors, size)
                sums[1, c] += np.bincount(at, weights, size)
        return total.items()
    return run


def _best_splits(categories: set[int]):
    """For each node of a model's level, the split that explains most of its errors; without one, all rows go left.

    Gives the nodes' columns, lower and upper bins, weights and gains, the weights that go right, and the values left and right.
    """
    def run(sums: np.ndarray) -> tuple[np.ndarray, ...]:
        width = sums.shape[1]
        alone = np.isin(np.arange(width), list(categories))[:, None]
        g, h = sums.reshape(2, width, -1, BINS).swapaxes(1, 2)
        all_g, all_h = (v[:, :1].sum(2, keepdims=True) for v in (g, h))
        # What goes right: one category, or all bins above a bound.
        right_g, right_h = (np.where(alone, v, v.sum(2, keepdims=True) - v.cumsum(2)) for v in (g, h))
        left_g, left_h = all_g - right_g, all_h - right_h
        gain = right_g ** 2 / (right_h + _SMOOTH) + left_g ** 2 / (left_h + _SMOOTH) - all_g ** 2 / (all_h + _SMOOTH)
        gain[(right_h < _LEAST) | (left_h < _LEAST)] = 0
        nodes, best = np.arange(len(g)), gain.reshape(len(g), -1).argmax(1)
        column, b = np.divmod(best, BINS)
        splits = gain[nodes, column, b] > 1e-9
        at = lambda v, otherwise: np.where(splits, v[nodes, column, b], otherwise)
        category = np.isin(column, list(categories))
        all_g, all_h = all_g.reshape(-1), all_h.reshape(-1)
        return (column, np.where(splits, b - category, 255), np.where(splits & category, b, 255), all_h, at(gain, 0.0), at(right_h, 0.0),
                at(left_g, all_g) / (at(left_h, all_h) + _SMOOTH), at(right_g, 0.0) / (at(right_h, 0.0) + _SMOOTH))

    return run


def _scored(recent: dict):
    """Takes what the latest trees give from the stored errors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, model in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                bins, errors, _ = _unpacked(*[batch.column(c)[i].as_buffer() for c in (2, 3, 4)])
                yield batch.slice(i, 1).set_column(3, "errors", pa.array([_missing(bins, errors, recent[model]).tobytes()], pa.binary()))
    return run


def to_table(spark: SparkSession, models: list[Trees]) -> DataFrame:
    """Models as rows, in the form that :func:`from_table` reads."""
    rows = [(i, float(m.start), *(part.tolist() for part in (m.column, m.low, m.high, m.leaf, m.cover, m.gain))) for i, m in enumerate(models)]
    numbers = ", ".join(f"{name} array<array<double>>" for name in ("low", "high", "leaf", "cover", "gain"))
    return spark.createDataFrame(rows, f"model int, start double, column array<array<int>>, {numbers}")


def from_table(table: DataFrame) -> list[Trees]:
    return [Trees(r["start"], *(np.array(r[name]) for name in ("column", "low", "high", "leaf", "cover", "gain")))
            for r in table.orderBy("model").collect()]


def score(rows: DataFrame, models: dict[int, list[Trees]], x: Column, of: Column | None = None) -> DataFrame:
    """Adds ``predictions``: what each model of the row's set (by default set 0) makes of its features ``x``."""
    return _with(rows, "predictions", "array<double>", models, lambda model, values: model.predict(values), x, of)


def leaves(rows: DataFrame, models: dict[int, list[Trees]], x: Column, of: Column | None = None) -> DataFrame:
    """Adds ``leaves``: where the row ends in the first tree of each model."""
    return _with(rows, "leaves", "array<int>", models, lambda model, values: model.leaves(values)[:, 0], x, of)


def explained(rows: DataFrame, model: Trees, x: Column) -> DataFrame:
    """Adds ``added``, what each feature adds to a row's prediction (see :meth:`Trees.explain`)."""
    return _with(rows, "added", "array<array<double>>", {0: [model]}, lambda own, values: own.explain(values)[0], x, None).withColumn(
        "added", F.col("added")[0])


def _with(rows: DataFrame, name: str, kind: str, models: dict[int, list[Trees]], function, x: Column, of: Column | None) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(kind)
    def found(x: pd.Series, own: pd.Series) -> pd.Series:
        out = np.empty(len(x), object)
        for s in own.unique():
            at = np.flatnonzero(own == s)
            values = np.stack(x.iloc[at])
            out[at] = list(np.stack([function(model, values) for model in shared.value[s]], 1))
        return pd.Series(out)

    return rows.withColumn(name, found(x, F.lit(0) if of is None else of))
