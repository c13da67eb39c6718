"""Exact per-group order statistics that stay distributed under skew.

Spark's exact ``percentile`` merges every distinct value of a group in one
task, so a group holding a third of the table would land in one task's
memory. This module finds exact order statistics by selection over bins:

1. every value falls into a bin by its logarithm, so bins are ordered like the
   values. The weight of each (group, bin) is summed with an ordinary aggregate
   (partial per task, so a hot group is pre-aggregated where it lies), and a
   running sum over the *bins* of a group finds the one that holds the wanted
   cumulative weight;
2. only rows of that bin go on. They are aggregated by exact value for the final
   choice; while a bin still holds more rows than one task should sort, it is
   first split into finer ones.

Every shuffle carries aggregated bins or the rows of one narrow bin, never a whole
group, and the result is exact. The same machinery serves unweighted quantiles
(weight 1, k-th smallest value) and weighted lower medians.

Weights are turned into whole numbers before they are summed, so a running sum
does not depend on the order of addition and a group whose weight splits exactly
in half gets its lower value. The chosen bins and the results are small tables;
they are written first, so that Spark sends them to the rows instead of moving the
rows, and nothing is computed twice.

Rows with a null or non-finite value are ignored. Null group keys form their
own group (keys are compared null-safely).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import written

#: A bin with more rows than this is split before its values are sorted.
SORTED_ROWS = 1_000_000
#: Bins in each doubling of the value, from coarse to fine. The first are few, so that a task sums up many rows
#: in each, and narrow enough that about a hundredth of a group goes on.
_BINS = (1 << 6, 1 << 20, 1 << 34)
#: Weights are counted in units of 2**-40.
_UNIT = float(1 << 40)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _bin(x: Column, level: int) -> Column:
    """The number of the value's bin; a larger value never has a smaller number."""
    place = F.floor((F.log2(F.abs(x)) + 1100.0) * float(_BINS[level])) + 1
    return F.when(x == 0, F.lit(0)).when(x > 0, place).otherwise(-place).cast("long")


def _on(keys, left: DataFrame, right: DataFrame) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _in_chosen(base: DataFrame, chosen: DataFrame, keys, level: int) -> DataFrame:
    """The rows that fall into a chosen bin of their group, with its target, threshold and total."""
    bins = chosen.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_tid", "_bin", "_thr", "_tw")
    same = [base[k].eqNullSafe(bins[f"_key{i}"]) for i, k in enumerate(keys)]
    return base.join(bins, reduce(lambda a, b: a & b, same, _bin(F.col("_x"), level) == F.col("_bin"))).select(
        *keys, "_x", "_w", "_tid", "_thr", "_tw")


def _first_reaching(df: DataFrame, part, order: str, weight: str, threshold: str) -> DataFrame:
    """Rows of df (one per bin) where the running weight first reaches the threshold."""
    win = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cum = df.withColumn("_cum", F.sum(weight).over(win))
    return cum.filter((F.col("_cum") >= F.col(threshold)) & (F.col("_cum") - F.col(weight) < F.col(threshold))) \
        .withColumn(threshold, F.col(threshold) - (F.col("_cum") - F.col(weight))).drop("_cum")


def select_ranked(df: DataFrame, keys, value: str, targets: dict, weight: str | None = None) -> DataFrame:
    """Per group, the first value (ascending) whose cumulative weight reaches each target.

    ``targets`` maps an output column name to a function of the group's total
    weight returning the cumulative-weight threshold (for the k-th smallest
    value with unit weights: k + 1). Returns one row per group with a value
    column per target (null when the threshold exceeds the total).
    """
    keys = list(keys)
    names = list(targets)
    whole = "decimal(38,0)" if weight else "long"
    w = F.round(F.col(weight) * _UNIT).cast("decimal(28,0)") if weight else F.lit(1).cast("long")
    base = (
        df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_x"), w.alias("_w"))
        .where(_finite(F.col("_x")) & F.col("_w").isNotNull())
    )

    bins = base.groupBy(*keys, _bin(F.col("_x"), 0).alias("_bin")).agg(F.sum("_w").alias("_bw"), F.count("_x").alias("_n"))
    bins = bins.withColumn("_tw", F.sum("_bw").over(Window.partitionBy(*keys)))
    bins = bins.withColumn("_t", F.explode(F.array(*[
        F.struct(F.lit(i).alias("tid"), fn(F.col("_tw")).cast(whole).alias("t"))
        for i, fn in enumerate(targets.values())
    ]))).select(*keys, "_bin", "_bw", "_n", "_tw", F.col("_t.tid").alias("_tid"), F.col("_t.t").alias("_thr"))
    chosen = written(_first_reaching(bins, keys + ["_tid"], "_bin", "_bw", "_thr"), "chosen-bins")
    level = 0
    while level + 1 < len(_BINS) and (chosen.agg(F.max("_n")).first()[0] or 0) > SORTED_ROWS:
        rows = _in_chosen(base, chosen, keys, level)
        level += 1
        bins = rows.groupBy(*keys, "_tid", _bin(F.col("_x"), level).alias("_bin")).agg(
            F.sum("_w").alias("_bw"), F.count("_x").alias("_n"), F.first("_thr").alias("_thr"), F.first("_tw").alias("_tw"))
        chosen = written(_first_reaching(bins, keys + ["_tid"], "_bin", "_bw", "_thr"), "chosen-bins")

    values = _in_chosen(base, chosen, keys, level).groupBy(*keys, "_tid", "_x").agg(
        F.sum("_w").alias("_bw"), F.first("_thr").alias("_thr"), F.first("_tw").alias("_tw"))
    picked = _first_reaching(values, keys + ["_tid"], "_x", "_bw", "_thr")
    return written(picked.groupBy(*keys).agg(F.first("_tw").alias("_total"), *[
        F.max(F.when(F.col("_tid") == i, F.col("_x"))).alias(name) for i, name in enumerate(names)
    ]), "order-statistics")


def group_quantiles(df: DataFrame, keys, value: str, probs: dict) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position q x (n - 1) of the sorted values).

    ``probs`` maps output column names to probabilities. Groups with no
    finite value are absent. Equal to pandas ``quantile`` and DuckDB ``quantile_cont``.
    """
    targets = {}
    for name, q in probs.items():
        pos = lambda n, q=q: (n - 1) * F.lit(float(q))
        targets[f"_{name}_lo"] = lambda n, pos=pos: F.floor(pos(n)) + 1
        targets[f"_{name}_hi"] = lambda n, pos=pos: F.ceil(pos(n)) + 1
    keys = list(keys)
    picked = select_ranked(df, keys, value, targets)
    cols = []
    for name, q in probs.items():
        pos = (F.col("_total") - 1) * float(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*keys, *cols)


def _stacked(df: DataFrame, keys, columns: dict, extra=()) -> DataFrame:
    """Long form (keys, _col, _x[, extra]) of several value columns, for one selection pass."""
    parts = F.array(*[F.struct(F.lit(name).alias("c"), F.col(src).cast("double").alias("x"))
                      for name, src in columns.items()])
    return df.select(*keys, *extra, F.explode(parts).alias("_s")).select(
        *keys, *extra, F.col("_s.c").alias("_col"), F.col("_s.x").alias("_x"))


def _unstack(long: DataFrame, keys, names, value: str) -> DataFrame:
    return long.groupBy(*keys).agg(*[F.max(F.when(F.col("_col") == n, F.col(value))).alias(n) for n in names])


def group_medians(df: DataFrame, keys, columns: dict) -> DataFrame:
    """Exact medians (average of the two middle values) of several columns per group, in one pass."""
    keys = list(keys)
    long = group_quantiles(_stacked(df, keys, columns), keys + ["_col"], "_x", {"_m": 0.5})
    return _unstack(long, keys, list(columns), "_m")


def weighted_lower_median(df: DataFrame, keys, value: str, weight: str, name: str) -> DataFrame:
    """First value (ascending) whose cumulative weight reaches half the group's total weight."""
    return select_ranked(df, keys, value, {name: lambda tw: F.ceil(tw / 2)}, weight=weight).drop("_total")


def weighted_lower_medians(df: DataFrame, keys, columns: dict, weight: str) -> DataFrame:
    """Weighted lower medians of several columns per group in one pass, plus the total weight."""
    keys = list(keys)
    long = select_ranked(_stacked(df, keys, columns, extra=[weight]), keys + ["_col"], "_x",
                         {"_m": lambda tw: F.ceil(tw / 2)}, weight=weight)
    out = long.groupBy(*keys).agg((F.first("_total").cast("double") / _UNIT).alias("total_weight"), *[
        F.max(F.when(F.col("_col") == n, F.col("_m"))).alias(n) for n in columns])
    return out
