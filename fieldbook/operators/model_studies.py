"""Studies of the yield and cost models: other learners, cross-validation, spread and importance.

All read rows as vectors with their ``role`` (fit, calibration or test), ``actual``
and log-scale ``label``, or panel rows with their ``fold``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators import evaluation, forecasting, splits
from fieldbook.session import written


def on_own_scale(prediction: Column) -> Column:
    return F.greatest(F.exp(prediction) - 1, F.lit(0.0))


def second_learner(vectors: DataFrame, trees: int = 40, depth: int = 10) -> DataFrame:
    """``actual`` and ``predicted`` of the test rows by a random forest."""
    forest = RandomForestRegressor(labelCol="label", numTrees=trees, maxDepth=depth, maxBins=64, seed=1)
    model = forest.fit(vectors.where("role = 'fit'"))
    return model.transform(vectors.where("role = 'test'")).select("actual", on_own_scale(F.col("prediction")).alias("predicted"))


def fit_linear(vectors: DataFrame) -> tuple[LinearRegressionModel, list[float], float, float]:
    """An elastic net with the mean of each position of its fit rows, its mixing weight and its strength.

    Both settings are those with the least error in three folds.
    """
    fit = splits.kfold(vectors.where("role = 'fit'"), 3).withColumnRenamed("fold", "part")
    learner, judge = LinearRegression(labelCol="label", solver="normal"), RegressionEvaluator(labelCol="label")
    settings = [(mix, strength) for mix in (0.1, 0.5, 0.9) for strength in (0.001, 0.01, 0.1)]

    def fitted(rows: DataFrame, mix: float, strength: float) -> LinearRegressionModel:
        return learner.copy({learner.elasticNetParam: mix, learner.regParam: strength}).fit(rows)

    def error(setting: tuple[float, float]) -> float:
        # Each fit reads the stored rows once. Spark's CrossValidator would keep a copy of them for every fold.
        return sum(judge.evaluate(fitted(fit.where(F.col("part") != part), *setting).transform(fit.where(F.col("part") == part))) for part in range(3))

    errors = forecasting.side_by_side(error, settings, 4)
    mix, strength = settings[min(range(len(settings)), key=errors.__getitem__)]
    means = fit.select(Summarizer.mean(F.col("features"))).first()[0]
    return fitted(fit, mix, strength), means.toArray().tolist(), mix, strength


def contributions(vectors: DataFrame, columns: list[str], weights: list[float], means: list[float], top: int) -> DataFrame:
    """The ``top`` panel columns that move each row's linear prediction most away from that of a mean row."""
    x = vector_to_array("features")
    moved = {c: reduce(Column.__add__, [(x[i] - means[i]) * weights[i] for i, own in enumerate(columns) if own == c], F.lit(0.0))
             for c in forecasting.FEATURES}
    parts = F.array_sort(F.array(*[F.struct((-F.abs(v)).alias("order"), F.lit(c).alias("feature"), v.alias("contribution"))
                                   for c, v in moved.items()]))
    others = [c for c in vectors.columns if c != "features"]
    return vectors.select(*others, F.posexplode(F.slice(parts, 1, top)).alias("rank", "p")).select(
        *others, "p.feature", "p.contribution", F.when(F.col("p.contribution") < 0, "lowers").otherwise("raises").alias("direction"),
        (F.col("rank") + 1).alias("rank"))


def cross_validate(rows: DataFrame, k: int = 5) -> DataFrame:
    """Errors of models that learned from the other folds, by target and fold; fold -1 is their mean, -2 their deviation."""
    work = [(target, fold) for target in forecasting.TARGETS for fold in range(k)]
    others = [rows.where(F.col("fold") != fold) for fold in range(k)]
    learned = forecasting.learn([(others[fold], target) for target, fold in work])
    scored = [forecasting.score(rows.where(F.col("fold") == fold), own).select(
        F.lit(target).alias("target"), "fold", F.col(forecasting.TARGETS[target]).alias("actual"),
        on_own_scale(F.col("prediction")).alias("predicted")) for (target, fold), own in zip(work, learned, strict=True)]
    names = ("rmse", "mae", "r2")
    folds = written(evaluation.regression_metrics(reduce(DataFrame.unionByName, scored), ("target", "fold")).select(
        "target", "fold", *names), "fold-metrics")
    overall = [folds.groupBy("target").agg(*[f(n).alias(n) for n in names]).select("target", F.lit(fold).alias("fold"), *names)
               for fold, f in ((-1, F.avg), (-2, F.stddev_samp))]
    return reduce(DataFrame.unionByName, [folds, *overall])


def resampled_models(fit: DataFrame, members: int = 20) -> dict[str, forecasting.Learned]:
    """For each target, models of ``members`` bootstrap resamples of the fit rows; all are trained together."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(members - 1)), lambda member: splits.bootstrap_multiplicity(member).cast("double"))
    return dict(zip(forecasting.TARGETS, forecasting.learn([(fit, target) for target in forecasting.TARGETS], drawn), strict=True))


def band(predictions: Column, members: int) -> tuple[Column, Column, Column]:
    """The 10 % and 90 % percentiles, interpolated, and the sample deviation of an array of predictions."""
    def percentile(share: float) -> Column:
        at = share * (members - 1)
        low, high = sorted_[int(at)], sorted_[min(int(at) + 1, members - 1)]
        return low + (high - low) * (at - int(at))

    sorted_ = F.array_sort(predictions)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    mean = total(predictions) / members
    squares = total(F.transform(predictions, lambda x: (x - mean) * (x - mean)))
    return percentile(0.1), percentile(0.9), F.sqrt(squares / (members - 1))


def shuffled_samples(test: DataFrame, repeats: int, cap: int) -> DataFrame:
    """Per repeat, up to ``cap`` rows as they are (``feature`` null) and once more with each feature shuffled.

    The rows are those of the smallest hashes, so no more than ``cap`` a repeat are sorted in one task.
    """
    parts = []
    for repeat in range(repeats):
        draw = lambda salt: splits.unit_uniform(splits.DEFAULT_SEED, f"perm-{repeat}-{salt}", *[F.col(k) for k in splits.KEY])
        picked = test.withColumn("_u", draw("pick")).orderBy("_u", *splits.KEY).limit(cap)
        parts.append(picked.drop("_u").withColumns({"repeat": F.lit(repeat), "_shuffle": draw("shuffle")}))
    rows = written(reduce(DataFrame.unionByName, parts), "shuffled-samples")
    order = lambda *by: F.row_number().over(Window.partitionBy("repeat").orderBy(*by))
    other = rows.select("repeat", order("_shuffle", *splits.KEY).alias("_at"), F.struct(*forecasting.FEATURES).alias("_other"))
    paired = rows.withColumn("_at", order(*splits.KEY)).join(other, ["repeat", "_at"]).drop("_at", "_shuffle")
    every = paired.withColumn("feature", F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, forecasting.FEATURES))))
    return every.withColumns({c: F.when(F.col("feature") == c, F.col("_other")[c]).otherwise(F.col(c))
                              for c in forecasting.FEATURES}).drop("_other")


def permutation_importance(samples: DataFrame, learned: forecasting.Learned, target: str) -> DataFrame:
    """How much R2 the model loses when a feature is shuffled: mean and deviation over the repeats."""
    scored = forecasting.score(samples, learned).select(
        "repeat", F.coalesce("feature", F.lit("")).alias("feature"), F.col(forecasting.TARGETS[target]).alias("actual"),
        on_own_scale(F.col("prediction")).alias("predicted"))
    r2 = written(evaluation.regression_metrics(scored, ("repeat", "feature")).select("repeat", "feature", "r2", "n"), "shuffled-r2")
    whole = r2.where("feature = ''").select("repeat", F.col("r2").alias("whole"))
    drop = F.col("whole") - F.col("r2")
    return r2.where("feature != ''").join(whole, "repeat").groupBy("feature").agg(
        F.avg(drop).alias("drop_mean"), F.stddev_pop(drop).alias("drop_std"),
        F.count(F.lit(1)).cast("int").alias("n_repeats"), F.max("n").alias("n_rows"))
