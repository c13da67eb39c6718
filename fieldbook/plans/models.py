"""Training of the yield and cost models, and forecasts with the trained models."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import economics, evaluation, forecasting, model_studies, quality, splits, trees
from fieldbook.plans import panel
from fieldbook.session import newest, publish, publish_folder, table_home, written
from fieldbook.sources import tables


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.leakage_report(panel.prepared_panel(spark, data_dir))


def with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable panel rows with their ``role`` and ``fold``. Both are hashes of the row's key, so the stored panel is read as it is, without a copy."""
    return splits.kfold(splits.calibration_split(splits.random_split(panel.usable_panel(spark, data_dir))))


def target_encoding_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target means of the fit rows' text columns, each row's from the other folds."""
    fit = with_roles(spark, data_dir).where("role = 'fit'")
    every, parts = forecasting.all_target_means(forecasting.target_sums(fit), True), []
    for target, value in forecasting.TARGETS.items():
        means = every[value]
        encoded = forecasting.encode(fit, means)
        parts.append(encoded.select("source_file", "line_no", F.lit(target).alias("target"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"encoded_{c}").alias("encoding")) for c in means])).alias("e")))
    return reduce(DataFrame.unionByName, parts).select("source_file", "line_no", "target", "e.column_name", "e.encoding")


def _home(spark: SparkSession, data_dir: str) -> str:
    return table_home(spark, "forecast-models", data_dir)


def held_out(held: DataFrame, target: str, learned: forecasting.Learned, spread: forecasting.Spread) -> DataFrame:
    """Predictions of calibration and test rows, in the form that the evaluation reads."""
    return forecasting.predict(held, learned, spread).select(
        "source_file", "line_no", F.xxhash64("source_file", "line_no").alias("record_id"), F.lit(target).alias("target"),
        F.lit("primary").alias("model"), F.when(F.col("role") == "test", "test").otherwise("calibration").alias("split"), "state", "crop",
        F.col(forecasting.TARGETS[target]).alias("actual"), "predicted", "q10", "q90", F.lit(None).cast("double").alias("bootstrap_std"))


def _save(spark: SparkSession, folder: str, learned: forecasting.Learned, spread: forecasting.Spread) -> None:
    learned.model.write().save(f"{folder}/model")
    for column, table in learned.means.items():
        table.write.parquet(f"{folder}/means-{column}")
    spark.createDataFrame([(learned.mean, spread.low, spread.high)], "mean double, low array<array<double>>, high array<array<double>>").write.parquet(
        f"{folder}/numbers")
    trees.to_table(spark, learned.trees).write.parquet(f"{folder}/trees")
    trees.to_table(spark, spread.trees).write.parquet(f"{folder}/spread")


def saved_model(spark: SparkSession, home: str, target: str) -> tuple[forecasting.Learned, forecasting.Spread]:
    folder = f"{home}/{target}"
    numbers = spark.read.parquet(f"{folder}/numbers").first()
    means = {c: spark.read.parquet(f"{folder}/means-{c}") for c in forecasting.ENCODED}
    read = lambda name: trees.from_table(spark.read.parquet(f"{folder}/{name}"))
    return (forecasting.Learned(PipelineModel.load(f"{folder}/model"), means, numbers["mean"], read("trees")),
            forecasting.Spread(read("spread"), numbers["low"], numbers["high"]))


def train(spark: SparkSession, data_dir: str, studies: bool = False, home: str | None = None) -> str:
    """Trains, evaluates and saves the models of both targets; returns their folder.

    They are in use from then on, unless they are saved at another ``home``.

    Beside the models it holds the predictions of all held-out rows, by target, the
    factors that calibrate the intervals, and the metrics as JSON. With ``studies`` it
    also holds the errors of a second learner, of plain means and of five folds. A new
    version of the folder appears once all of it is there.
    """
    forecasting.check_leakage()
    rows = with_roles(spark, data_dir)
    fit, held = rows.where("role = 'fit'"), rows.where("role != 'fit'")
    learned = forecasting.learn_with_spreads([fit])[0]

    def fill(folder: str) -> None:
        for target, parts in learned.items():
            _save(spark, f"{folder}/{target}", *parts)
        cached = written(reduce(DataFrame.unionByName, [held_out(held, target, *parts) for target, parts in learned.items()]).withColumn(
            "prediction_id", F.xxhash64("record_id", "target")), "held-out-predictions")
        factors = evaluation.calibrate_interval_factor(spark, cached)
        factors.write.parquet(f"{folder}/factors")
        intervals = evaluation.apply_interval(cached, factors)
        cached.join(intervals.select("prediction_id", "lower", "upper"), "prediction_id").select(
            "model", "target", "split", "actual", "predicted", "lower", "upper", "bootstrap_std", "state", "crop",
        ).write.partitionBy("target").parquet(f"{folder}/predictions")

        if studies:
            second = [model_studies.second_learner(written(_vectors(rows, target, learned[target][0]), "model-vectors")).withColumn(
                "target", F.lit(target)) for target in learned]
            second = reduce(DataFrame.unionByName, second).withColumns({"model": F.lit("comparison"), "split": F.lit("test")})
            columns = ("model", "target", "split", "actual", "predicted", "crop", "state")
            evaluation.baseline_table(cached.select(*columns).unionByName(second, allowMissingColumns=True)).write.parquet(f"{folder}/baselines")
            model_studies.cross_validate(fit).write.parquet(f"{folder}/cross-validation")

        test = cached.where("split = 'test'")
        wide = evaluation.regression_metrics(test, ("target",)).select("target", "r2", "rmse", "mae", "smape").join(
            evaluation.log_scale_metrics(test, ("target",)).select("target", F.col("r2").alias("log_r2")), "target").join(
            evaluation.interval_coverage(intervals).select("target", F.col("coverage_pct").alias("coverage")), "target").join(
            cached.groupBy("target").agg(F.count_if(F.col("split") == "calibration").alias("n_calibration"),
                                         F.count_if(F.col("split") == "test").alias("n_test")), "target")
        counts = {"n_fit": F.lit(fit.count()), "clean_rows": F.lit(panel.clean_returns(spark, data_dir).count())}
        names = [c for c in wide.columns if c != "target"] + list(counts)
        wide.withColumns(counts).select("target", F.struct(*names).alias("metrics")).coalesce(1).write.json(f"{folder}/metrics")

    return publish_folder(spark, home or _home(spark, data_dir), fill)


def models_in_use(spark: SparkSession, data_dir: str) -> str | None:
    return newest(spark, _home(spark, data_dir))


def put_in_use(spark: SparkSession, data_dir: str, homes: dict[str, str]) -> str:
    """From now on, forecasts use each target's model from its folder in ``homes``; all are switched in one step.

    The models used before stay in their own folder, so the switch is undone by passing
    that one. The record notes how many clean rows the panel has now, not at training.
    """
    def gathered(read: Callable[[str], DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [read(home).where(F.col("target") == target) for target, home in homes.items()])

    def fill(folder: str) -> None:
        for target, home in homes.items():
            _save(spark, f"{folder}/{target}", *saved_model(spark, home, target))
        gathered(lambda home: spark.read.parquet(f"{home}/factors")).write.parquet(f"{folder}/factors")
        gathered(lambda home: spark.read.parquet(f"{home}/predictions")).write.partitionBy("target").parquet(f"{folder}/predictions")
        rows = F.lit(panel.clean_returns(spark, data_dir).count())
        gathered(lambda home: spark.read.json(f"{home}/metrics")).withColumn(
            "metrics", F.col("metrics").withField("clean_rows", rows)).coalesce(1).write.json(f"{folder}/metrics")

    return publish_folder(spark, _home(spark, data_dir), fill)


def trained_home(spark: SparkSession, data_dir: str) -> str:
    """The folder of the newest saved models, which are trained first if there are none."""
    return models_in_use(spark, data_dir) or train(spark, data_dir)


def train_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job with all its studies; returns the test metrics."""
    return saved_metrics(spark, train(spark, data_dir, studies=True))


METRICS = ("r2", "log_r2", "rmse", "mae", "smape", "coverage", "n_fit", "n_calibration", "n_test")


def saved_metrics(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.json(f"{home}/metrics").select("target", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"metrics.{n}").cast("double").alias("value")) for n in METRICS])).alias("m")).select("target", "m.*")


def model_rows(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Usable panel rows with their ``role``, ``actual``, ``label`` and the vector ``features`` of the saved model.

    Target means of the rows that the models learned from come from other folds.
    """
    return _vectors(with_roles(spark, data_dir), target, saved_model(spark, trained_home(spark, data_dir), target)[0])


def _vectors(rows: DataFrame, target: str, learned: forecasting.Learned) -> DataFrame:
    value = forecasting.TARGETS[target]
    encoded = forecasting.crossfit(rows.where("role = 'fit'"), target, learned.mean).unionByName(
        forecasting.encode(rows.where("role != 'fit'"), learned.means, learned.mean))
    return forecasting.features(encoded, learned.model).select(
        "source_file", "line_no", "role", F.col(value).alias("actual"), F.log1p(value).alias("label"), "features")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the saved models read of every usable panel row, position by position."""
    parts = []
    for target in forecasting.TARGETS:
        vectors = model_rows(spark, data_dir, target)
        names = F.array(*[F.lit(name) for _, name in forecasting.position_names(vectors)])
        parts.append(vectors.select("source_file", "line_no", F.lit(target).alias("target"), "label",
                                    vector_to_array("features").alias("features"), names.alias("feature_names")))
    return reduce(DataFrame.unionByName, parts)


def quantile_interval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 10 % and 90 % quantiles of each target for the rows that the saved models haven't learned from."""
    home, held = trained_home(spark, data_dir), with_roles(spark, data_dir).where("role != 'fit'")
    parts = [held_out(held, target, *saved_model(spark, home, target)) for target in forecasting.TARGETS]
    return reduce(DataFrame.unionByName, parts).select("source_file", "line_no", "target", "q10", "q90")


def feature_importance_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each panel column counts in the saved models: its share of what all splits explained."""
    home, rows = trained_home(spark, data_dir), []
    for target in forecasting.TARGETS:
        model = saved_model(spark, home, target)[0].trees[0]
        gains = np.bincount(model.column.ravel(), model.gain.ravel(), len(forecasting.FEATURES))
        shares = dict(zip(forecasting.FEATURES, (gains / (gains.sum() or 1.0)).tolist(), strict=True))
        ranked = sorted(shares.items(), key=lambda item: (-item[1], item[0]))
        rows += [(target, column, weight, rank) for rank, (column, weight) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "target string, feature string, importance double, rank int")


def served_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the saved models still fit the panel as it is now, and their intervals are credible."""
    home = trained_home(spark, data_dir)
    record = {r.target: r.metrics.asDict() for r in spark.read.json(f"{home}/metrics").collect()}
    value = lambda target, name: None if record.get(target, {}).get(name) is None else float(record[target][name])
    trained, now = value("yield", "clean_rows"), float(panel.clean_returns(spark, data_dir).count())
    rows = [("clean_rows", trained, now, None if trained is None else trained == now)]
    columns = set(panel.prepared_panel(spark, data_dir).columns)
    for target in forecasting.TARGETS:
        needed = forecasting.needed_columns(PipelineModel.load(f"{home}/{target}/model"))
        coverage = value(target, "coverage")
        rows += [(f"features_{target}", float(len(needed)), float(len(needed & columns)), needed <= columns),
                 (f"coverage_{target}", coverage, None, None if coverage is None else 60 < coverage < 100)]
    return spark.createDataFrame(rows, "check_name string, recorded double, current double, passed boolean")


def scenario_rows(spark: SparkSession, data_dir: str, scenarios: DataFrame) -> DataFrame:
    """Scenarios with the columns that the saved models read; stops when these no longer fit the panel."""
    failed = [r.check_name for r in served_model_check(spark, data_dir).where("not passed").collect()]
    if failed:
        raise RuntimeError(f"the saved models failed these checks, train them anew: {', '.join(failed)}")
    rows = quality.engineer_features(scenarios)
    missing = sorted(set(forecasting.FEATURES) - set(rows.columns))
    if missing:
        raise ValueError(f"scenarios lack feature columns: {', '.join(missing)}")
    return written(rows, "scenarios")


def _forecast(spark: SparkSession, data_dir: str, scenarios: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Point and calibrated bounds of both targets for scenarios with unique ``keys``.

    Uses the saved models, which are trained first if there are none.
    """
    home, rows = trained_home(spark, data_dir), scenario_rows(spark, data_dir, scenarios)
    factors = {r.target: r.factor for r in spark.read.parquet(f"{home}/factors").collect()}
    out = rows
    for target in forecasting.TARGETS:
        scored = forecasting.predict(rows, *saved_model(spark, home, target))
        low, high = evaluation.interval_bounds(F.col("predicted"), F.col("q10"), F.col("q90"), F.lit(factors[target]))
        out = out.join(scored.select(*keys, F.col("predicted").alias(f"{target}_point"), low.alias(f"{target}_lower"),
                                     high.alias(f"{target}_upper")), list(keys))
    return out


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts every submitted scenario and stores the forecasts."""
    scenarios = economics.scenarios(tables.forecast_requests(spark, data_dir))
    out = _forecast(spark, data_dir, scenarios, ("request_id",))
    return publish(out.select(
        "request_id", *[f"{t}_{b}" for t in forecasting.TARGETS for b in ("point", "lower", "upper")],
        F.when(F.col("quantity") > 0, F.col("yield_point") / F.col("quantity")).alias("yield_per_ha"),
        *[(F.col(f"{t}_upper") - F.col(f"{t}_lower")).alias(f"{t}_width") for t in forecasting.TARGETS],
    ), f"{table_home(spark, 'forecasts', data_dir)}")


def area_sensitivity(spark: SparkSession, data_dir: str, areas=(0.5, 1.0, 2.0, 5.0)) -> DataFrame:
    """Forecasts every scenario for several plot areas, with cost per hectare and profit."""
    scenarios = economics.scenarios(tables.forecast_requests(spark, data_dir)).withColumn(
        "quantity", F.explode(F.array(*map(F.lit, areas))))
    price = economics.vintage_price(economics.catalogue_price(F.col("crop")), F.col("year"))
    out = _forecast(spark, data_dir, scenarios, ("request_id", "quantity")).withColumn("_indicative", price)
    assessed = economics.assess(out, economics.assessment_price(), economics.assessment_cost())
    return assessed.select("request_id", F.col("quantity").alias("area_ha"), "yield_point", "cost_point", "profit",
                           (F.col("cost_point") / F.col("quantity")).alias("cost_per_hectare"))
