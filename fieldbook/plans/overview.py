"""Overview queries over the prepared and usable panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import quality, rollups
from fieldbook.plans import panel


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.prepared_panel(spark, data_dir)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = quality.outlier_flags(panel.clean_returns(spark, data_dir))
    return flagged.select("source_file", "line_no", "crop", "z_efficiency", "z_cost",
                          "efficiency_ratio", "is_outlier")


def outlier_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return quality.outlier_report(panel.prepared_panel(spark, data_dir), top)


def panel_filter_view(spark: SparkSession, data_dir: str, states=None, crops=None,
                      year_from=None, year_to=None, drop_outliers: bool = True) -> DataFrame:
    view = quality.filter_view(panel.prepared_panel(spark, data_dir), states, crops,
                               year_from, year_to, drop_outliers)
    return view.select("source_file", "line_no", "state", "crop", "year", "is_outlier")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.headline_kpis(panel.usable_panel(spark, data_dir))


def production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.production_by_year(panel.usable_panel(spark, data_dir))


def rollup_by_dimension(spark: SparkSession, data_dir: str, dimension: str = "state",
                        limit: int | None = 20) -> DataFrame:
    return rollups.by_dimension(panel.usable_panel(spark, data_dir), dimension, limit)


def top_states_by_metric(spark: SparkSession, data_dir: str, metric: str = "production_quintals",
                         limit: int = 15, ascending: bool = False) -> DataFrame:
    return rollups.top_states_by(panel.usable_panel(spark, data_dir), metric, limit, ascending)


def crop_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.crop_mix(panel.usable_panel(spark, data_dir))


def season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.season_distribution(panel.usable_panel(spark, data_dir))


def state_crop_median_matrix(spark: SparkSession, data_dir: str, value: str = "median_efficiency") -> DataFrame:
    return rollups.state_crop_matrix(panel.usable_panel(spark, data_dir), value)


def efficiency_cost_quadrants(spark: SparkSession, data_dir: str, dimension: str = "state") -> DataFrame:
    return rollups.efficiency_vs_cost(panel.usable_panel(spark, data_dir), dimension)


def distribution_summary(spark: SparkSession, data_dir: str, column: str = "production_efficiency") -> DataFrame:
    return rollups.distribution_summary(panel.usable_panel(spark, data_dir), column)


def yearly_metric_trend(spark: SparkSession, data_dir: str, metric: str = "production_quintals",
                        by: str | None = None) -> DataFrame:
    return rollups.yearly_metric_trend(panel.usable_panel(spark, data_dir), metric, by)


def yearly_efficiency_band(spark: SparkSession, data_dir: str, group: str = "crop") -> DataFrame:
    return rollups.yearly_efficiency_band(panel.usable_panel(spark, data_dir), group)


def variety_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.value_frequencies(panel.prepared_panel(spark, data_dir), "crop", "variety")


def zone_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.value_frequencies(panel.prepared_panel(spark, data_dir), "state", "recommended_zone")


def spearman_correlation_matrix(spark: SparkSession, data_dir: str,
                                columns=rollups.DEFAULT_CORRELATION_COLUMNS) -> DataFrame:
    return rollups.spearman_matrix(panel.usable_panel(spark, data_dir), columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per state (relative standard deviation ``rsd``)."""
    usable = panel.usable_panel(spark, data_dir)
    return usable.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("variety", rsd).cast("bigint").alias("approx_varieties"),
        F.approx_count_distinct("recommended_zone", rsd).cast("bigint").alias("approx_zones"),
        F.approx_count_distinct("source_file", rsd).cast("bigint").alias("approx_files"),
    ).orderBy("state")


def approx_group_medians(spark: SparkSession, data_dir: str,
                         groups=("state", "recommended_zone", "variety"), accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per wide grouping (rank error about 1/accuracy of n per group)."""
    usable = panel.usable_panel(spark, data_dir)
    probs = [0.25, 0.5, 0.75]
    agg = usable.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("production_efficiency", probs, accuracy).alias("_e"),
        F.percentile_approx("cost_per_unit", probs, accuracy).alias("_c"),
    )
    return agg.select(
        *groups, "n",
        *[F.col("_e")[i].alias(f"efficiency_q{int(q * 100)}") for i, q in enumerate(probs)],
        *[F.col("_c")[i].alias(f"cost_q{int(q * 100)}") for i, q in enumerate(probs)],
    )
