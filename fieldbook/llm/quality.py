"""Text quality from document statistics, by histogram gradient-boosted trees.

Spark computes the statistics of every text. A bounded sample of labelled rows
trains the trees with numpy: values are put into bins once, and each tree level
needs only sums of gradients per bin. The trees are complete binary trees laid
out in arrays, so a batch of rows walks all of them with a few vector steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.batches import measure_texts
from fieldbook.llm.words import SPACED, Chunk, scramble
from fieldbook.session import scratch_path

#: Labelled rows that are used at most to fit the trees, chosen by a hash of their statistics.
TRAINING_ROWS = 50_000

_KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
          "blank": b" \t", "line": b"\n\r", "stop": b".,;:", "loud": b"!?", "quote": b"'\"()-",
          "accent": bytes(range(0x80, 0x100))}
STATISTICS = ("log_words", "word_bytes", "word_spread", "short_words", "long_words", "distinct_words",
              *(f"{kind}_share" for kind in _KINDS), "symbol_share")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbers that describe each whole text: word lengths, repeated words and shares of kinds of bytes."""
    kind_of = np.full(256, len(_KINDS), np.uint8)
    for i, members in enumerate(_KINDS.values()):
        kind_of[list(members)] = i

    def measure(chunk: Chunk):
        sizes = np.maximum(np.diff(chunk.offsets), 1)
        count = np.diff(chunk.bounds)
        words = np.maximum(count, 1)
        length = (chunk.end - chunk.start).astype(np.float64)
        row = chunk.row_of_word()

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values, chunk.rows)

        mean = total(length) / words
        spread = np.sqrt(np.maximum(total(length ** 2) / words - mean ** 2, 0))
        _, first = np.unique(chunk.hash ^ scramble(row.astype(np.uint64)), return_index=True)
        distinct = np.bincount(row[first], minlength=chunk.rows) / words
        kinds = kind_of[chunk.data]
        shares = []
        for kind in range(len(_KINDS) + 1):
            running = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
            shares.append(np.diff(running[chunk.offsets]) / sizes)
        return (np.log1p(count), mean, spread, total(length <= 3) / words, total(length > 12) / words, distinct, *shares)

    return measure_texts(docs, id_column, text_column, SPACED, ", ".join(f"{s} double" for s in STATISTICS), measure, keep)


@dataclass(frozen=True)
class Trees:
    """``feature``, ``bound``: per tree, the inner nodes by level; ``leaf``: per tree, the leaves' values."""

    start: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of every row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = self.leaf.shape[1].bit_length() - 1
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              smooth: float = 5.0) -> Trees:
    """Boosts trees on the logistic loss. Without rows of both labels, every score is the share of label 1 or 0.5."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(start, np.zeros((0, 2 ** depth - 1), int), np.zeros((0, 2 ** depth - 1)), np.zeros((0, 2 ** depth)))
    width = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], x[:, f], "left") for f in range(width)], 1)
    slots = binned + np.arange(width) * bins
    score, made = np.full(len(x), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, bound = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            count = 2 ** level
            at = ((node - count + 1)[:, None] * (width * bins) + slots).reshape(-1)
            sums = [np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for v in (gradient, weight)]
            g, h = sums
            gain = g ** 2 / (h + smooth) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smooth)
            best = gain[..., :-1].reshape(count, -1).argmax(1)
            own = np.arange(count) + count - 1
            feature[own], cut = np.divmod(best, bins - 1)
            bound[own] = edges[feature[own], cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > bound[node])
        leaf_of = node - len(feature)
        leaf = rate * np.bincount(leaf_of, gradient, 2 ** depth) / (np.bincount(leaf_of, weight, 2 ** depth) + smooth)
        score += leaf[leaf_of]
        made.append((feature, bound, leaf))
    return Trees(start, *(np.array(column) for column in zip(*made, strict=True)))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", keep: tuple[str, ...] = (), training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row's id, the columns in ``keep``, and ``score``: how likely its label is 1.

    ``labels`` holds ids and labels 0 or 1; others are ignored. At most
    ``training_rows`` of them are used. Only statistics of the text count, never
    other columns. Null and empty texts are scored too; repeated rows each get a
    score; without labels all scores are 0.5.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "text-statistics")
    text_statistics(docs, id_column, text_column, keep).write.parquet(path)
    known = spark.read.parquet(path)
    marked = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label"))
    sample = known.join(marked, F.col(id_column) == F.col("_id")).select("_label", *STATISTICS)
    sample = sample.orderBy(F.xxhash64(*STATISTICS), "_label").limit(training_rows).toPandas().to_numpy(float)
    trees = spark.sparkContext.broadcast(fit_trees(sample[:, 1:], sample[:, 0]))
    width = len(keep) + 1

    def score(batches):
        for batch in batches:
            x = np.stack([column.to_numpy() for column in batch.columns[width:]], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(trees.value.predict(x))],
                                             names=[*batch.schema.names[:width], "score"])

    kept = known.select(id_column, *keep)
    return known.select(id_column, *keep, *STATISTICS).mapInArrow(score, kept.schema.add("score", "double"))
