"""Model diagnostics over the stored prediction cache (holdout predictions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import evaluation
from fieldbook.session import publish, table_home, written
from fieldbook.sources import tables


def _preds(spark, data_dir):
    return tables.holdout_predictions(spark, data_dir)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(_preds(spark, data_dir))


def log_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.log_scale_metrics(_preds(spark, data_dir))


def actual_vs_predicted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.actual_vs_predicted_range(_preds(spark, data_dir))


def residual_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of all predictions, stored by target."""
    residuals = evaluation.residual_frame(_preds(spark, data_dir))
    return publish(residuals, table_home(spark, "residuals", data_dir), partition_by=("target",)).select(residuals.columns)


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return evaluation.residual_histogram(evaluation.residual_frame(_preds(spark, data_dir)), bins)


def calibrate_interval_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibrate_interval_factor(spark, _preds(spark, data_dir))


def _intervals(spark, data_dir):
    preds = _preds(spark, data_dir)
    return evaluation.apply_interval(preds, evaluation.calibrate_interval_factor(spark, preds))


def apply_prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir).select("prediction_id", "target", "predicted", "lower", "upper")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.interval_coverage(_intervals(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    return evaluation.calibration_table(_intervals(spark, data_dir), n_bins)


def model_comparison_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_comparison_deltas(evaluation.regression_metrics(_preds(spark, data_dir)))


def headline_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of each target, also stored as JSON with one object per target."""
    table = written(evaluation.headline_metrics(_preds(spark, data_dir), _intervals(spark, data_dir)), "headline-metrics")
    record = table.select("target", F.struct(*[c for c in table.columns if c != "target"]).alias("metrics"))
    publish(record.coalesce(1), table_home(spark, "headline-metrics", data_dir), "json")
    return table


def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.baseline_table(_preds(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what some of these queries return,
# used by the tests to check the Spark plans.
REGRESSION_METRICS_SQL = """
with pairs as (
  select model, target, split, actual a, predicted p from holdout_predictions
  where actual is not null and predicted is not null
), firsts as (
  select model, target, split, avg(a) ma, avg(abs(a)) mabs from pairs group by all
), j as (
  select p.*, f.ma, 1e-6 * greatest(f.mabs, 1.0) t from pairs p join firsts f using (model, target, split)
)
select model, target, split, count(*) n, sqrt(avg((a - p) * (a - p))) rmse, avg(abs(a - p)) mae,
  case when max(a) > min(a) then 1 - sum((a - p) * (a - p)) / sum((a - ma) * (a - ma)) end r2,
  100 * avg(case when abs(a) > t then abs(a - p) / abs(a) end) mape,
  100 * avg(case when (abs(a) + abs(p)) / 2 > t then abs(a - p) / ((abs(a) + abs(p)) / 2) end) smape,
  avg(a) mean_actual, avg(p) mean_predicted, avg(p) - avg(a) bias
from j group by model, target, split
"""

ACTUAL_VS_PREDICTED_RANGE_SQL = """
select model, target, least(min(actual), min(predicted)) low, greatest(max(actual), max(predicted)) high,
  count(*) filter (where actual is not null and predicted is not null) n_points
from holdout_predictions group by model, target
"""

RESIDUAL_FRAME_SQL = """
select prediction_id, model, target, state, crop, actual, predicted, actual - predicted residual,
  abs(actual - predicted) abs_residual,
  case when abs(actual) > 1e-9 then (actual - predicted) / abs(actual) * 100 end pct_error, bootstrap_std
from holdout_predictions where actual is not null and predicted is not null
"""
