"""Model features, robust within-crop outlier flags and the dashboard filter view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import refdata as R
from fieldbook.operators.quantiles import group_medians


def outlier_flags(panel: DataFrame, group: str = "crop",
                  z_threshold: float = R.OUTLIER_Z_THRESHOLD,
                  ratio_limit: float = R.OUTLIER_RATIO) -> DataFrame:
    """Add z_efficiency, z_cost, efficiency_ratio and is_outlier to every panel row.

    Per group (crop): robust z = |x - median| / (MAD / 0.6745) on production
    efficiency and on cost per hectare (0 for the whole group when MAD is 0),
    and the ratio of efficiency to the group median (undefined when that
    median is 0). A row is an outlier when either z exceeds the threshold or
    the ratio lies beyond ``ratio_limit`` either way.

    Medians are exact and computed by aggregation (see ``quantiles``); the
    per-group table is small and joins back without moving panel rows when
    Spark broadcasts it at run time.
    """
    eff, cost = "production_efficiency", "cost_per_unit"
    med = group_medians(panel, [group], {"_m_eff": eff, "_m_cost": cost})
    with_med = panel.join(med, group, "left")
    dev = with_med.select(
        group,
        F.abs(F.col(eff) - F.col("_m_eff")).alias("_d_eff"),
        F.abs(F.col(cost) - F.col("_m_cost")).alias("_d_cost"),
    )
    mad = group_medians(dev, [group], {"_mad_eff": "_d_eff", "_mad_cost": "_d_cost"})
    stats = med.join(mad, group, "left")
    joined = panel.join(stats, group, "left")

    def robust_z(x: str, m: str, mad_col: str) -> Column:
        mad_v = F.col(mad_col)
        return F.when(mad_v.isNull() | (mad_v == 0), F.lit(0.0)).otherwise(
            F.abs(F.col(x) - F.col(m)) / (mad_v / R.MAD_SCALE)
        )

    z_eff = robust_z(eff, "_m_eff", "_mad_eff")
    z_cost = robust_z(cost, "_m_cost", "_mad_cost")
    ratio = F.when(F.col("_m_eff") != 0, F.col(eff) / F.col("_m_eff"))
    flagged = (z_eff > z_threshold) | (z_cost > z_threshold) | (ratio > ratio_limit) | (ratio < 1.0 / ratio_limit)
    return joined.select(
        *panel.columns,
        z_eff.alias("z_efficiency"),
        z_cost.alias("z_cost"),
        ratio.alias("efficiency_ratio"),
        F.coalesce(flagged, F.lit(False)).alias("is_outlier"),
    )


def engineer_features(panel: DataFrame) -> DataFrame:
    """log_quantity = ln(1 + max(q, 0)), sqrt_quantity = sqrt(max(q, 0)), year_index = year - 2001."""
    q = F.greatest(F.coalesce(F.col("quantity"), F.lit(0.0)), F.lit(0.0))
    q = F.when(F.col("quantity").isNull(), F.lit(None).cast("double")).otherwise(q)
    return panel.select(
        "*",
        F.log1p(q).alias("log_quantity"),
        F.sqrt(q).alias("sqrt_quantity"),
        (F.coalesce(F.col("year"), F.lit(R.YEAR_MIN)) - R.YEAR_MIN).cast("double").alias("year_index"),
    )


def prepare(panel: DataFrame, flag_outliers: bool = True) -> DataFrame:
    """Clean panel -> prepared panel: model features and the outlier flag on every row."""
    featured = engineer_features(panel)
    if not flag_outliers:
        return featured.withColumn("is_outlier", F.lit(False))
    return outlier_flags(featured).drop("z_efficiency", "z_cost", "efficiency_ratio")


def filter_view(prepared: DataFrame, states=None, crops=None, year_from=None, year_to=None,
                drop_outliers: bool = True) -> DataFrame:
    """Keep rows matching the state list, crop list, year range and outlier choice.

    Absent parameters do not filter. With defaults this is the usable panel
    every roll-up and ranking reads. The predicates are plain column filters,
    so on a stored prepared panel they reach the Parquet scan.
    """
    cond = F.lit(True)
    if states is not None:
        cond = cond & F.col("state").isin(list(states))
    if crops is not None:
        cond = cond & F.col("crop").isin(list(crops))
    if year_from is not None:
        cond = cond & (F.col("year") >= int(year_from))
    if year_to is not None:
        cond = cond & (F.col("year") <= int(year_to))
    if drop_outliers:
        cond = cond & ~F.coalesce(F.col("is_outlier"), F.lit(False))
    return prepared.filter(cond)


OUTLIER_REPORT_COLUMNS = (
    "source_file", "line_no", "crop", "state", "year", "quantity", "production",
    "production_efficiency", "cost", "cost_per_unit",
)


def outlier_report(prepared: DataFrame, top: int = 10) -> DataFrame:
    """Flagged rows, largest production efficiency first (a top-k, the limit is the feature)."""
    return (
        prepared.filter(F.col("is_outlier"))
        .select(*OUTLIER_REPORT_COLUMNS)
        .orderBy(F.desc("production_efficiency"), "source_file", "line_no")
        .limit(int(top))
    )
