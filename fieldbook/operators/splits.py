"""Repeatable splits, folds and resamples keyed on the row key.

Every assignment is a pure function of (key, seed, salt) through a hash, so
it is the same however the data is partitioned or ordered, needs no shuffle
and no driver-side random state. Different purposes use different salts so
their draws are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.quantiles import group_quantiles

KEY = ("source_file", "line_no")
DEFAULT_SEED = 20240101


def unit_uniform(seed: int, salt: str | Column, *cols) -> Column:
    """A uniform number in [0, 1) that depends only on the columns, seed and salt."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def random_split(df: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2, keys=KEY) -> DataFrame:
    u = unit_uniform(seed, "holdout", *[F.col(k) for k in keys])
    return df.withColumn("split", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def group_split(df: DataFrame, group: str = "state", seed: int = DEFAULT_SEED, test_share: float = 0.2) -> DataFrame:
    """Hold out whole groups: the label depends only on the group value and the seed.

    Each group is drawn on its own, so ``test_share`` is met on average over groups
    and a group keeps its label when others come or go.
    """
    value = F.col(group).cast("string")
    return df.withColumn("group_value", value).withColumn(
        "split", F.when(unit_uniform(seed, "group", F.col("group_value")) < test_share, "test").otherwise("train"))


def chronological_split(df: DataFrame, share: float = 0.8) -> DataFrame:
    """cutoff = linear 0.8 quantile of year; train when year <= cutoff."""
    cutoff = group_quantiles(df, [], "year", {"cutoff": share})
    return df.crossJoin(F.broadcast(cutoff)).withColumn(
        "split", F.when(F.col("year") <= F.col("cutoff"), "train").otherwise("test"))


def calibration_split(df: DataFrame, seed: int = DEFAULT_SEED, share: float = 0.15, keys=KEY) -> DataFrame:
    """Train rows become fit or calibration with a second, differently salted draw."""
    u = unit_uniform(seed, "calibration", *[F.col(k) for k in keys])
    return df.withColumn("role", F.when(F.col("split") == "test", "test")
                         .when(u < share, "calibration").otherwise("fit"))


def kfold(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, keys=KEY) -> DataFrame:
    u = unit_uniform(seed, "fold", *[F.col(c) for c in keys])
    return df.withColumn("fold", F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def bootstrap_multiplicity(member: int | Column, seed: int = DEFAULT_SEED, keys=KEY) -> Column:
    """Poisson(1) draw per row: the count of a row in a bootstrap resample of the same size.

    Inverse transform of a hashed uniform; the sum over n rows has mean n and
    variance n, as for multinomial resampling, and it needs no global state.
    ``member`` may be a column, to draw for many resamples in one expression.
    """
    u = unit_uniform(seed, F.concat(F.lit("bootstrap-"), F.lit(member).cast("string")), *[F.col(c) for c in keys])
    e1 = math.exp(-1.0)
    cdf, term, expr = e1, e1, F.lit(12)
    bounds = []
    for j in range(0, 12):
        bounds.append((j, cdf))
        term = term / (j + 1)
        cdf += term
    for j, c in reversed(bounds):
        expr = F.when(u < c, F.lit(j)).otherwise(expr)
    return expr.cast("int")


def bootstrap(df: DataFrame, member: int, seed: int = DEFAULT_SEED, keys=KEY) -> DataFrame:
    return df.withColumn("multiplicity", bootstrap_multiplicity(member, seed, keys))


def permutation_sample(df: DataFrame, feature: str, cap: int = 1500, seed: int = DEFAULT_SEED,
                       repeat: int = 0, keys=KEY) -> DataFrame:
    """min(cap, n) rows in hash order, with ``feature`` shuffled against the rest.

    The sample is the cap smallest hash draws (a bounded top-k, the cap is the
    feature); the permutation pairs the i-th row in one hash order with the
    i-th value in a second, independent hash order.
    """
    salt = f"perm-{repeat}"
    u1 = unit_uniform(seed, salt + "-pick", *[F.col(c) for c in keys])
    picked = df.withColumn("_u1", u1).orderBy("_u1", *keys).limit(int(cap))
    u2 = unit_uniform(seed, salt + "-shuffle", *[F.col(c) for c in keys])
    left = picked.withColumn("_pos", F.row_number().over(Window.orderBy("_u1", *keys)))
    right = picked.withColumn("_u2", u2).select(
        F.row_number().over(Window.orderBy("_u2", *keys)).alias("_pos"),
        F.col(feature).cast("string").alias("permuted_value"))
    return left.join(right, "_pos").drop("_pos", "_u1")
