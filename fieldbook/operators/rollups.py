"""Roll-ups of the usable panel for the overview dashboard.

All are grouped aggregates (partial aggregation per task, one shuffle of the
partial results keyed by the group). Grand totals are one-row aggregates
joined back with a cross join of one row, never a window over all rows.
Medians and quantiles come from the exact distributed selection in
``quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import refdata as R
from fieldbook.operators.quantiles import _on, group_medians, group_quantiles
from fieldbook.session import written

TONNE = R.QUINTALS_PER_TONNE


def _join_keys(left: DataFrame, right: DataFrame, keys, how="left") -> DataFrame:
    keys = list(keys)
    joined = left.alias("l").join(right.alias("r"), _on(keys, left, right), how)
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in keys],
                         *[F.col(f"l.{c}") for c in left.columns if c not in keys],
                         *[F.col(f"r.{c}") for c in right.columns if c not in keys])


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def headline_kpis(usable: DataFrame) -> DataFrame:
    """One row of national figures; an empty panel gives no row."""
    totals = usable.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("state").alias("states"),
        F.count_distinct("crop").alias("crops"),
        F.count_distinct("recommended_zone").alias("zones"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        _sum0("production_quintals").alias("total_production_quintals"),
        _sum0("quantity").alias("total_area_ha"),
        _sum0("cost").alias("total_cost_inr"),
        F.avg("production_efficiency").alias("mean_efficiency_q_per_ha"),
        F.avg("cost_per_unit").alias("mean_cost_per_ha"),
    ).filter(F.col("observations") > 0)
    medians = group_medians(usable, [], {
        "median_efficiency_q_per_ha": "production_efficiency",
        "median_cost_per_ha": "cost_per_unit",
    })
    return totals.crossJoin(medians).select(
        F.col("observations").cast("bigint"),
        F.col("states").cast("bigint"),
        F.col("crops").cast("bigint"),
        F.col("zones").cast("bigint"),
        F.col("year_min").cast("int"),
        F.col("year_max").cast("int"),
        "total_production_quintals",
        (F.col("total_production_quintals") / TONNE).alias("total_production_tonnes"),
        "total_area_ha",
        "total_cost_inr",
        "mean_efficiency_q_per_ha",
        "median_efficiency_q_per_ha",
        "mean_cost_per_ha",
        "median_cost_per_ha",
        F.when(F.col("total_area_ha") != 0, F.col("total_cost_inr") / F.col("total_area_ha")).alias("total_cost_per_ha"),
        (F.col("mean_efficiency_q_per_ha") / TONNE).alias("yield_per_hectare_tonnes"),
    )


def production_by_year(usable: DataFrame) -> DataFrame:
    agg = usable.groupBy("year").agg(
        _sum0("production_quintals").alias("production_quintals"),
        _sum0("quantity").alias("area_ha"),
        _sum0("cost").alias("cost_inr"),
        F.count(F.lit(1)).alias("observations"),
    )
    return agg.select(
        F.col("year").cast("int"), "production_quintals", "area_ha", "cost_inr",
        F.col("observations").cast("bigint"),
        (F.col("production_quintals") / TONNE).alias("production_tonnes"),
        F.try_divide(F.col("production_quintals"), F.col("area_ha")).alias("yield_q_per_ha"),
        F.try_divide(F.col("cost_inr"), F.col("area_ha")).alias("cost_per_ha"),
        (F.col("year") - R.YEAR_MIN).cast("int").alias("year_index"),
    ).orderBy("year")


ROLLUP_METRICS = (
    "production_quintals", "area_ha", "cost_inr", "observations", "mean_efficiency",
    "median_efficiency", "mean_cost_per_ha", "production_tonnes", "cost_per_ha",
)


def by_dimension(usable: DataFrame, dimension: str = "state", limit: int | None = 20) -> DataFrame:
    """Totals and efficiency statistics per value of ``dimension``, largest production first."""
    if dimension not in usable.columns:
        raise KeyError(f"unknown panel column: {dimension}")
    keyed = usable.withColumn("dimension_value", F.col(dimension).cast("string"))
    agg = keyed.groupBy("dimension_value").agg(
        _sum0("production_quintals").alias("production_quintals"),
        _sum0("quantity").alias("area_ha"),
        _sum0("cost").alias("cost_inr"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("production_efficiency").alias("mean_efficiency"),
        F.avg("cost_per_unit").alias("mean_cost_per_ha"),
    )
    med = group_medians(keyed, ["dimension_value"], {"median_efficiency": "production_efficiency"})
    out = _join_keys(agg, med, ["dimension_value"]).select(
        "dimension_value", "production_quintals", "area_ha", "cost_inr",
        F.col("observations").cast("bigint"), "mean_efficiency", "median_efficiency",
        "mean_cost_per_ha",
        (F.col("production_quintals") / TONNE).alias("production_tonnes"),
        F.try_divide(F.col("cost_inr"), F.col("area_ha")).alias("cost_per_ha"),
    ).orderBy(F.desc("production_quintals"), F.asc_nulls_first("dimension_value"))
    return out.limit(int(limit)) if limit else out


def top_states_by(usable: DataFrame, metric: str = "production_quintals", limit: int = 15,
                  ascending: bool = False) -> DataFrame:
    """States ordered by one roll-up metric, ties by state, first ``limit`` (a top-k report)."""
    if metric not in ROLLUP_METRICS:
        raise KeyError(f"unknown roll-up metric: {metric}")
    rolled = by_dimension(usable, "state", None)
    order = F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)
    top = rolled.orderBy(order, F.asc_nulls_first("dimension_value")).limit(int(limit))
    win = Window.orderBy(order, F.asc_nulls_first("dimension_value"))
    return top.select(
        F.row_number().over(win).cast("int").alias("rank"),
        F.col("dimension_value").alias("state"),
        F.col(metric).cast("double").alias("metric_value"),
        F.col("observations"),
    )


def crop_mix(usable: DataFrame) -> DataFrame:
    """Per crop totals and percentage shares of national production, area and cost."""
    agg = usable.groupBy("crop").agg(
        _sum0("production_quintals").alias("production_quintals"),
        _sum0("quantity").alias("area_ha"),
        _sum0("cost").alias("cost_inr"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("production_efficiency").alias("mean_efficiency"),
        F.avg("cost_per_unit").alias("mean_cost_per_ha"),
    )
    totals = usable.agg(
        _sum0("production_quintals").alias("_tp"), _sum0("quantity").alias("_ta"), _sum0("cost").alias("_tc"))

    def share(c, t):
        return F.when(F.col(t) != 0, F.col(c) * 100.0 / F.col(t))

    return agg.crossJoin(F.broadcast(totals)).select(
        "crop", "production_quintals", "area_ha", "cost_inr", F.col("observations").cast("bigint"),
        "mean_efficiency", "mean_cost_per_ha",
        (F.col("production_quintals") / TONNE).alias("production_tonnes"),
        share("production_quintals", "_tp").alias("production_share_pct"),
        share("area_ha", "_ta").alias("area_share_pct"),
        share("cost_inr", "_tc").alias("cost_share_pct"),
    ).orderBy(F.desc("production_quintals"), "crop")


def season_distribution(usable: DataFrame) -> DataFrame:
    agg = usable.groupBy("season_name").agg(
        _sum0("production_quintals").alias("production_quintals"),
        _sum0("quantity").alias("area_ha"),
        _sum0("cost").alias("cost_inr"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("production_efficiency").alias("mean_efficiency"),
    )
    total = usable.agg(F.count(F.lit(1)).alias("_n"))
    return agg.crossJoin(F.broadcast(total)).select(
        "season_name", "production_quintals", "area_ha", "cost_inr",
        F.col("observations").cast("bigint"), "mean_efficiency",
        (F.col("observations") * 100.0 / F.col("_n")).alias("share_pct"),
    ).orderBy(F.desc("observations"), "season_name")


MATRIX_VALUES = {
    "median_efficiency": ("production_efficiency", "median"),
    "mean_efficiency": ("production_efficiency", "mean"),
    "median_cost": ("cost_per_unit", "median"),
    "mean_cost": ("cost_per_unit", "mean"),
}


def state_crop_matrix(usable: DataFrame, value: str = "median_efficiency") -> DataFrame:
    """Long (state, crop, value) table of the requested statistic; pivot for display."""
    if value not in MATRIX_VALUES:
        raise KeyError(f"unknown matrix value: {value}")
    column, stat = MATRIX_VALUES[value]
    if stat == "mean":
        out = usable.groupBy("state", "crop").agg(F.avg(column).alias("value"))
    else:
        out = group_medians(usable, ["state", "crop"], {"value": column})
    return out.select("state", "crop", F.col("value").cast("double")).orderBy("state", "crop")


def efficiency_vs_cost(usable: DataFrame, dimension: str = "state") -> DataFrame:
    """Quadrant of each group against the medians of the group medians."""
    med = group_medians(usable, [dimension], {
        "median_efficiency": "production_efficiency", "median_cost_per_ha": "cost_per_unit"})
    counts = usable.groupBy(dimension).agg(F.count(F.lit(1)).alias("observations"))
    groups = _join_keys(med, counts, [dimension])
    finite = groups.filter(
        F.col("median_efficiency").isNotNull() & F.col("median_cost_per_ha").isNotNull()
        & ~F.isnan("median_efficiency") & ~F.isnan("median_cost_per_ha"))
    centre = group_medians(finite.withColumn("_all", F.lit(1)), ["_all"], {
        "_E": "median_efficiency", "_C": "median_cost_per_ha"}).drop("_all")
    hi_e = F.col("median_efficiency") >= F.col("_E")
    lo_c = F.col("median_cost_per_ha") <= F.col("_C")
    quadrant = (
        F.when(hi_e & lo_c, "High yield / low cost")
        .when(hi_e, "High yield / high cost")
        .when(lo_c, "Low yield / low cost")
        .otherwise("Low yield / high cost")
    )
    return finite.crossJoin(F.broadcast(centre)).select(
        F.col(dimension).cast("string").alias("name"), "median_efficiency", "median_cost_per_ha",
        F.col("observations").cast("bigint"), quadrant.alias("quadrant"),
    ).orderBy(F.desc("median_efficiency"), "name")


def distribution_summary(usable: DataFrame, column: str = "production_efficiency") -> DataFrame:
    """Mean, sample std, bias-adjusted skew and fixed percentiles of one column (ten rows)."""
    x = F.col(column).cast("double")
    moments = usable.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.skewness(x).alias("_g1"))
    probs = {"p1": 0.01, "p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    qs = group_quantiles(usable, [], column, probs)
    n = F.col("_n").cast("double")
    skew = F.when(n > 2, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    stats = moments.filter(F.col("_n") > 0).crossJoin(qs).select("mean", "std", skew.alias("skew"), *probs)
    names = ["mean", "std", "skew", *probs]
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(nm).alias("statistic"), F.col(nm).cast("double").alias("value")) for nm in names
    ])).alias("s")).select("s.*")


TREND_METRICS = ("production_quintals", "quantity", "cost")


def yearly_metric_trend(usable: DataFrame, metric: str = "production_quintals", by: str | None = None) -> DataFrame:
    if metric not in TREND_METRICS:
        raise KeyError(f"unknown trend metric: {metric}")
    if by is not None and by not in ("state", "crop"):
        raise KeyError(f"unknown trend grouping: {by}")
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")
    return (
        usable.groupBy(F.col("year").cast("int").alias("year"), group.alias("group_value"))
        .agg(_sum0(metric).alias("value"))
        .orderBy("year", "group_value")
    )


def yearly_efficiency_band(usable: DataFrame, group: str = "crop") -> DataFrame:
    keyed = usable.where(F.col(group).isNotNull()).select(
        F.col(group).cast("string").alias("group_value"), F.col("year").cast("int").alias("year"),
        "production_efficiency")
    qs = group_quantiles(keyed, ["group_value", "year"], "production_efficiency",
                         {"q25": 0.25, "median": 0.5, "q75": 0.75})
    counts = keyed.groupBy("group_value", "year").agg(F.count(F.lit(1)).alias("n"))
    return _join_keys(counts, qs, ["group_value", "year"]).select(
        "group_value", "year", "q25", "median", "q75", F.col("n").cast("bigint")
    ).orderBy("group_value", "year")


def value_frequencies(prepared: DataFrame, parent: str, child: str) -> DataFrame:
    """Rows per (parent, child), ranked within the parent by count then child value."""
    counts = prepared.groupBy(parent, child).agg(F.count(F.lit(1)).alias("n"))
    win = Window.partitionBy(parent).orderBy(F.desc("n"), F.asc_nulls_first(child))
    return counts.select(parent, child, F.col("n").cast("bigint"),
                         F.row_number().over(win).cast("int").alias("rank")).orderBy(parent, "rank")


DEFAULT_CORRELATION_COLUMNS = (
    "quantity", "production_quintals", "production_efficiency", "cost", "cost_per_unit", "year",
)


#: A value that makes up at least this share of its column is looked up in a table of at most 1000 values a column.
_FREQUENT = 0.001


def _average_ranks(cells: DataFrame) -> DataFrame:
    """Adds to each cell the average ``rank`` of its ``value`` within its ``series``; ties share the mean of their positions.

    Distinct values are counted by aggregation, and positions come from a running sum
    over parts of their sorted order, so no task holds a whole series.
    """
    counts = cells.groupBy("series", "value").agg(F.count(F.lit(1)).alias("n"))
    parts = written(counts.repartitionByRange("series", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    series, running = Window.partitionBy("series"), Window.partitionBy("series", "part").orderBy("value")
    sums = parts.groupBy("series", "part").agg(F.sum("n").alias("own"))
    sums = written(sums.select("series", "part", (F.sum("own").over(series.orderBy("part")) - F.col("own")).alias("before"),
                               F.sum("own").over(series).alias("total")), "value-parts")
    ranks = parts.join(sums, ["series", "part"]).withColumn(
        "rank", F.col("before") + F.sum("n").over(running) - (F.col("n") - 1) / 2)
    ranks = written(ranks.select("series", "value", "rank", (F.col("n") >= _FREQUENT * F.col("total")).alias("frequent")), "value-ranks")
    found = cells.join(F.broadcast(ranks.where("frequent").drop("frequent")), ["series", "value"], "left")
    rare = found.where("rank is null").drop("rank").join(ranks.where("not frequent").drop("frequent"), ["series", "value"])
    return found.where("rank is not null").unionByName(rare)


def spearman_matrix(usable: DataFrame, columns=DEFAULT_CORRELATION_COLUMNS,
                    keys=("source_file", "line_no")) -> DataFrame:
    """Spearman rho for every ordered pair over rows where both values are present.

    rho is the Pearson correlation of average ranks, rounded to 4 decimals
    half-to-even. All cells are ranked in one long table and then brought together
    once by row. When no column has a missing value (the usual case for the usable
    panel) each column is ranked once; otherwise each pair on its own complete rows.
    """
    columns, keys = list(columns), list(keys)
    present = {c: F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in columns}
    keyed = usable.select(*keys, *[F.when(present[c], F.col(c).cast("double")).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    some_missing = any(keyed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first())
    # A series is a column on the rows of one pair, or on all rows.
    of = {(pair, c): f"{pair}:{c}" if some_missing else c for pair in pairs for c in pair}
    cells = {of[pair, c]: F.when(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull(), F.col(c)) for pair in pairs for c in pair}
    long = keyed.select(*keys, F.explode(F.array(*[F.struct(F.lit(s).alias("series"), v.alias("value")) for s, v in cells.items()])).alias("cell"))
    ranked = _average_ranks(long.select(*keys, "cell.*").where("value is not null"))
    rows = ranked.groupBy(*keys).agg(*[F.max(F.when(F.col("series") == s, F.col("rank"))).alias(f"r{i}") for i, s in enumerate(cells)])
    at = {s: f"r{i}" for i, s in enumerate(cells)}

    def rho(pair: tuple[str, str]) -> Column:
        a, b = (F.col(at[of[pair, c]]) for c in pair)
        known = (F.count(a) >= 2) & (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0)
        return F.when(known, F.bround(F.corr(a, b), 4))

    row = rows.agg(*[rho(pair).alias(f"rho{i}") for i, pair in enumerate(pairs)])
    out = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"rho{i}").alias("rho"))
           for i, pair in enumerate(pairs) for a, b in dict.fromkeys((pair, pair[::-1]))]
    return row.select(F.explode(F.array(*out)).alias("r")).select("r.*")
