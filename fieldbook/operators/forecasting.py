"""Yield and cost models of the panel: features, leakage guard, training and scoring.

High-cardinality text columns are replaced by smoothed target means. For rows that
a model is fitted on, these come from other folds only. Means are small tables, so
adding them moves no panel rows. A Spark ML pipeline prepares the other columns, and
boosted trees learn from all of them; models that are needed together are trained
together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators import splits, trees
from fieldbook.session import written

TARGETS = {"yield": "production_quintals", "cost": "cost"}
ENCODED = ("state", "crop", "variety", "recommended_zone")
LEVELS = ("season_name", "season_duration", "unit", "zone_scope", "crop_group", "variety_class")
NUMBERS = ("quantity", "year", "log_quantity", "sqrt_quantity", "year_index")
FEATURES = (*ENCODED, *LEVELS, *NUMBERS)
#: Columns that are derived from a target or from both.
EXCLUDED = ("production", "production_quintals", "production_tons", "production_efficiency", "cost", "cost_per_unit", "is_outlier")


def check_leakage(features=FEATURES) -> None:
    """Stops a job that would learn a target from a column derived from it."""
    leaking = sorted(set(features) & set(EXCLUDED))
    if leaking:
        raise ValueError(f"columns derived from a target can't be features: {', '.join(leaking)}")


def leakage_report(prepared: DataFrame) -> DataFrame:
    """Per target: every feature, and every excluded column that the panel has."""
    check_leakage()
    rows = [(t, c, False) for t in TARGETS for c in FEATURES]
    rows += [(t, c, True) for t in TARGETS for c in EXCLUDED if c in prepared.columns]
    return prepared.sparkSession.createDataFrame(rows, "target string, column_name string, is_excluded boolean")


def _smoothed(n: Column, total: Column, squares: Column, n_all: Column, total_all: Column, squares_all: Column) -> Column:
    """l * mean + (1 - l) * overall mean, with l = n / (n + variance / overall variance)."""
    spread = lambda k, s, q: F.greatest(q / k - (s / k) * (s / k), F.lit(0.0))
    mean = total_all / n_all
    whole = spread(n_all, total_all, squares_all)
    share = n / (n + spread(n, total, squares) / whole)
    return F.when((n > 0) & (whole > 0), share * total / n + (1 - share) * mean).otherwise(mean)


class Sums(NamedTuple):
    """For each text of each column and each fold (``rows``): number, sum and squares of every target around its mean (``centres``)."""

    rows: DataFrame
    centres: dict[str, float]


def target_sums(fit: DataFrame, columns: tuple[str, ...] = ENCODED, values: tuple[str, ...] = tuple(TARGETS.values())) -> Sums:
    """What all target means of the fit rows are made of; one pass serves every column, target and fold."""
    found = fit.agg(*[F.avg(v).alias(v) for v in values]).first()
    centres = {v: found[v] or 0.0 for v in values}
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    cells = fit.select("fold", *[(F.col(v) - centre).alias(v) for v, centre in centres.items()], texts.alias("t"))
    sums = [part for v in values for part in (F.count(v).alias(f"n_{v}"), F.sum(v).alias(f"s_{v}"), F.sum(F.col(v) * F.col(v)).alias(f"q_{v}"))]
    return Sums(written(cells.groupBy("t.column_name", "t.value", "fold").agg(*sums), "target-sums"), centres)


def _means(sums: Sums, column: str, crossfit: bool) -> DataFrame:
    """Each target's mean for each ``value`` of ``column``; with ``crossfit`` per ``fold``, from the rows of other folds."""
    own = sums.rows.where(F.col("column_name") == column).drop("column_name")
    parts = [f"{part}_{v}" for v in sums.centres for part in "nsq"]
    if crossfit:
        rest = lambda c, *by: F.sum(c).over(Window.partitionBy(*by)) - F.col(c)
        folds = own.groupBy("fold").agg(*[F.sum(c).alias(c) for c in parts])
        every = folds.agg(*[F.sum(c).alias(f"all_{c}") for c in parts])
        folds = folds.crossJoin(every).select("fold", *[(F.col(f"all_{c}") - F.col(c)).alias(f"all_{c}") for c in parts])
        own = own.select("value", "fold", *[rest(c, "value").alias(c) for c in parts]).join(F.broadcast(folds), "fold")
    else:
        own = own.groupBy("value").agg(*[F.sum(c).alias(c) for c in parts])
        own = own.crossJoin(own.agg(*[F.sum(c).alias(f"all_{c}") for c in parts]))
    means = [(_smoothed(*[F.col(f"{p}{c}_{v}") for p in ("", "all_") for c in "nsq"]) + centre).alias(v) for v, centre in sums.centres.items()]
    # Stored, so that Spark knows how small they are and sends them to the rows instead of moving the rows.
    return written(own.select("value", *(["fold"] if crossfit else []), *means), "encodings")


def all_target_means(sums: Sums, crossfit: bool, columns: tuple[str, ...] = ENCODED) -> dict[str, dict[str, DataFrame]]:
    """For each target column and each text column, the ``encoding`` of its values (see :func:`target_means`)."""
    tables = dict(zip(columns, side_by_side(lambda c: _means(sums, c, crossfit), columns), strict=True))
    return {v: {c: table.select("value", *(["fold"] if crossfit else []), F.col(v).alias("encoding")) for c, table in tables.items()}
            for v in sums.centres}


def target_means(fit: DataFrame, column: str, value: str, crossfit: bool) -> DataFrame:
    """``encoding`` of each value of ``column``; with ``crossfit`` per ``fold``, from the rows of other folds."""
    return all_target_means(target_sums(fit, (column,), (value,)), crossfit, (column,))[value][column]


def encode(rows: DataFrame, means: dict[str, DataFrame], otherwise: float | None = None) -> DataFrame:
    """Adds ``encoded_<column>``; values without a mean get ``otherwise``."""
    for column, table in means.items():
        table = table.select(F.col("value").alias("_value"), F.col("encoding").alias(f"encoded_{column}"),
                             *([F.col("fold").alias("_fold")] if "fold" in table.columns else []))
        same = F.col(column).eqNullSafe(F.col("_value"))
        rows = rows.join(table, same & (F.col("fold") == F.col("_fold")) if "_fold" in table.columns else same, "left")
        rows = rows.drop("_value", "_fold")
    return rows.fillna(otherwise, [f"encoded_{c}" for c in means]) if otherwise is not None else rows


def _numeric(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.col(c).cast("double") for c in NUMBERS}).withColumns(
        {c: F.coalesce(c, F.lit("Unknown")) for c in LEVELS})


#: What the trees read of a row, in this order, and which of these are numbers of levels.
INPUTS = (*[f"encoded_{c}" for c in ENCODED], *[f"{c}_i" for c in LEVELS], *[f"{c}_m" for c in NUMBERS])
CATEGORIES = set(range(len(ENCODED), len(ENCODED) + len(LEVELS)))


def prepare(fit: DataFrame) -> PipelineModel:
    """Numbers the levels, fills gaps and scales, as the fit rows have it; nothing of this depends on the target."""
    check_leakage()
    return Pipeline(stages=[
        StringIndexer(inputCols=list(LEVELS), outputCols=[f"{c}_i" for c in LEVELS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in LEVELS], outputCols=[f"{c}_v" for c in LEVELS]),
        Imputer(inputCols=list(NUMBERS), outputCols=[f"{c}_m" for c in NUMBERS], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_m" for c in NUMBERS], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=[*[f"encoded_{c}" for c in ENCODED], *[f"{c}_v" for c in LEVELS], "scaled"], outputCol="features"),
    ]).fit(_numeric(fit))


def features(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Encoded rows with the vector ``features`` and, for the trees, the same columns as ``x``."""
    return model.transform(_numeric(rows)).withColumn("x", F.array(*[F.col(c).cast("double") for c in INPUTS]))


def position_names(vectors: DataFrame) -> list[tuple[str, str]]:
    """For each position of ``features``, the panel column it comes from and its own name."""
    found = vectors.schema["features"].metadata["ml_attr"]["attrs"]
    names = [a["name"] for a in sorted((a for kind in found.values() for a in kind), key=lambda a: a["idx"])]
    out = []
    for name in names:
        if name.startswith("scaled_"):
            column = NUMBERS[int(name.removeprefix("scaled_"))]
            out.append((column, column))
        elif name.startswith("encoded_"):
            out.append((name.removeprefix("encoded_"), name))
        else:
            column = next(c for c in LEVELS if name.startswith(f"{c}_v_"))
            out.append((column, f"{column}={name.removeprefix(f'{column}_v_')}"))
    return out


def needed_columns(model: PipelineModel) -> set[str]:
    """The panel columns that a saved model reads."""
    inputs = {c for stage in model.stages if stage.hasParam("inputCols") and stage.isSet("inputCols") for c in stage.getInputCols()}
    return {c.removeprefix("encoded_") for c in inputs if c.startswith("encoded_")} | (inputs & {*LEVELS, *NUMBERS})


class Spread(NamedTuple):
    """Trees that group rows by the size of their errors; ``low`` and ``high`` by tree and leaf."""

    trees: list[trees.Trees]
    low: list[list[float]]
    high: list[list[float]]


class Learned(NamedTuple):
    """What a model needs for new rows: the preparation, the target means, and boosted trees (one model for each weight)."""

    model: PipelineModel
    means: dict[str, DataFrame]
    mean: float
    trees: list[trees.Trees]


def side_by_side(function: Callable, items: Iterable, jobs: int = 8) -> list:
    """Runs independent steps at once: many short jobs in a row leave most of a cluster idle."""
    with ThreadPool(jobs) as pool:
        return pool.map(function, items, chunksize=1)


def crossfit(fit: DataFrame, target: str, mean: float) -> DataFrame:
    """Fit rows encoded by the target means of the other folds."""
    value = TARGETS[target]
    return encode(fit, all_target_means(target_sums(fit, values=(value,)), True)[value], mean)


def learn(work: list[tuple[DataFrame, str]], weights: Column | None = None) -> list[Learned]:
    """A model for log(1 + target) from each set of fit rows with their ``fold``; all are trained together.

    ``weights`` gives each row several weights, and so several models for each set.
    Targets that share a table of fit rows also share its preparation.
    """
    weights = F.array(F.lit(1.0)) if weights is None else weights

    def ready(fit: DataFrame) -> tuple:
        sums = target_sums(fit)
        steps = side_by_side(lambda step: step(), (lambda: prepare(fit), lambda: all_target_means(sums, True), lambda: all_target_means(sums, False)))
        return sums.centres, *steps

    fits = {id(fit): fit for fit, _ in work}
    shared = dict(zip(fits, side_by_side(ready, fits.values()), strict=True))
    found, rows = [], []
    for i, (fit, target) in enumerate(work):
        value = TARGETS[target]
        centres, model, others, means = shared[id(fit)]
        found.append(Learned(model, means[value], centres[value], []))
        rows.append(features(encode(fit, others[value], centres[value]), model).select(
            F.lit(i).alias("set"), "x", F.log1p(value).alias("y"), weights.alias("weights")))
    fitted = trees.fit_together(written(reduce(DataFrame.unionByName, rows), "training-rows"), CATEGORIES)
    return [learned._replace(trees=fitted.get(i, [])) for i, learned in enumerate(found)]


def score(rows: DataFrame, learned: Learned) -> DataFrame:
    """Adds the log-scale ``predictions`` of all models, ``prediction`` of the first, and ``x``, to rows that they haven't learned from."""
    ready = features(encode(rows, learned.means, learned.mean), learned.model).select(*rows.columns, "x")
    return trees.score(ready, {0: learned.trees}, F.col("x")).withColumn("prediction", F.col("predictions")[0])


def error_spreads(errors: list[DataFrame], members: int = 10, depth: int = 4) -> list[Spread]:
    """How far errors reach below and above 0, for rows of every kind.

    Each table holds ``x`` and the log-scale error ``e`` of rows that a model hasn't
    seen. Trees on resampled rows group them by the size of their errors, and each
    leaf keeps the 10 % and 90 % quantiles of its own.
    """
    drawn = F.transform(F.sequence(F.lit(0), F.lit(members - 1)), lambda member: splits.bootstrap_multiplicity(member, keys=("x", "e")).cast("double"))
    rows = written(reduce(DataFrame.unionByName, [table.select(F.lit(i).alias("set"), "x", "e", F.abs("e").alias("y"), drawn.alias("weights"))
                                                  for i, table in enumerate(errors)]), "errors")
    models = trees.fit_together(rows, CATEGORIES, trees=1, depth=depth)
    placed = trees.leaves(rows, models, F.col("x"), F.col("set")).select("set", "e", F.posexplode("leaves").alias("tree", "leaf"))
    bounds = placed.groupBy("set", "tree", "leaf").agg(F.percentile_approx("e", [0.1, 0.9], 1000).alias("q")).collect()
    out = []
    for i in range(len(errors)):
        low, high = ([[0.0] * 2 ** depth for _ in range(members)] for _ in range(2))
        for r in bounds:
            if r["set"] == i:
                low[r["tree"]][r["leaf"]], high[r["tree"]][r["leaf"]] = r["q"]
        out.append(Spread(models.get(i, []), low, high))
    return out


def predict(rows: DataFrame, learned: Learned, spread: Spread) -> DataFrame:
    """Adds ``predicted``, ``q10`` and ``q90`` on the target's own scale; the quantiles are means over the trees of ``spread``."""
    placed = trees.leaves(score(rows, learned), {0: spread.trees}, F.col("x"))

    def reach(table: list[list[float]]) -> Column:
        values = F.array(*[F.array(*map(F.lit, line)) for line in table])
        each = F.zip_with(values, "leaves", lambda line, leaf: F.get(line, leaf))
        return F.coalesce(F.aggregate(each, F.lit(0.0), lambda total, v: total + v) / F.lit(len(table)), F.lit(0.0))

    back = lambda c: F.greatest(F.exp(c) - 1, F.lit(0.0))
    p = F.col("prediction")
    return placed.select(*rows.columns, back(p).alias("predicted"), back(p + F.least(reach(spread.low), F.lit(0.0))).alias("q10"),
                         back(p + F.greatest(reach(spread.high), F.lit(0.0))).alias("q90"))


def learn_with_spreads(fits: list[DataFrame], unseen_folds: int = 2) -> list[dict[str, tuple[Learned, Spread]]]:
    """For each set of fit rows, both targets' models and the reach of their errors.

    The errors are those of a second model on ``unseen_folds`` of the folds.
    """
    sets = [(fit, target) for fit in fits for target in TARGETS]
    learned = learn(sets + [(part, target) for part in [fit.where(F.col("fold") >= unseen_folds) for fit in fits] for target in TARGETS])
    unseen = [score(fit.where(F.col("fold") < unseen_folds), second).select("x", (F.log1p(TARGETS[target]) - F.col("prediction")).alias("e"))
              for (fit, target), second in zip(sets, learned[len(sets):], strict=True)]
    done = iter(zip(learned, error_spreads(unseen)))
    return [{target: next(done) for target in TARGETS} for _ in fits]
