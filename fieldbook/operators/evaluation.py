"""Model evaluation over a long prediction cache (one row per record, model and target).

Metrics are one- or two-pass aggregates grouped by (model, target, split);
per-row quantities (residuals, intervals) are projections. The interval
factor search replaces repeated coverage scans by one exact selection:
each row's set of covering factors is an interval, so the smallest factor
reaching the nominal coverage is an order statistic of the interval starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.quantiles import group_medians, group_quantiles, select_ranked
from fieldbook.session import written

GROUP = ("model", "target", "split")
NOMINAL = 0.80


def _small(groups: DataFrame) -> DataFrame:
    """Statistics of groups, stored first: Spark then knows their size and sends them to the predictions, which stay where they are."""
    return written(groups, "group-statistics")


def _metrics(df: DataFrame, keys, a: Column, p: Column) -> DataFrame:
    keys = list(keys)
    pairs = df.select(*keys, a.alias("_a"), p.alias("_p")).where(F.col("_a").isNotNull() & F.col("_p").isNotNull())
    first = _small(pairs.groupBy(*keys).agg(F.avg("_a").alias("_ma"), F.avg(F.abs("_a")).alias("_mabs")))
    joined = pairs.join(first, keys) if keys else pairs.crossJoin(first)
    t = 1e-6 * F.greatest(F.col("_mabs"), F.lit(1.0))
    err = F.col("_a") - F.col("_p")
    d = (F.abs("_a") + F.abs("_p")) / 2.0
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col("_a") - F.col("_ma")) * (F.col("_a") - F.col("_ma"))).alias("_sst"),
        F.max(F.col("_a")).alias("_amax"), F.min(F.col("_a")).alias("_amin"),
        F.avg(F.when(F.abs("_a") > t, F.abs(err) / F.abs("_a"))).alias("_mape"),
        F.avg(F.when(d > t, F.abs(err) / d)).alias("_smape"),
        F.avg("_a").alias("mean_actual"), F.avg("_p").alias("mean_predicted"),
    )
    return agg.select(
        *keys, "n", "rmse", "mae",
        F.when(F.col("_amax") > F.col("_amin"), 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"),
        (F.col("_mape") * 100.0).alias("mape"), (F.col("_smape") * 100.0).alias("smape"),
        "mean_actual", "mean_predicted", (F.col("mean_predicted") - F.col("mean_actual")).alias("bias"),
    )


def regression_metrics(preds: DataFrame, keys=GROUP) -> DataFrame:
    return _metrics(preds, keys, F.col("actual"), F.col("predicted"))


def log_scale_metrics(preds: DataFrame, keys=GROUP) -> DataFrame:
    ok = preds.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull() & (F.col("predicted") > -1))
    a = F.log1p(F.greatest(F.col("actual"), F.lit(0.0)))
    p = F.least(F.greatest(F.log1p(F.col("predicted")), F.lit(-12.0)), F.lit(20.0))
    return _metrics(ok, keys, a, p)


def actual_vs_predicted_range(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", "target").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("low"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("high"),
        F.count_if(F.col("actual").isNotNull() & F.col("predicted").isNotNull()).cast("bigint").alias("n_points"),
    )


def residual_frame(preds: DataFrame) -> DataFrame:
    ok = preds.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    res = F.col("actual") - F.col("predicted")
    return ok.select(
        "prediction_id", "model", "target", "state", "crop", "actual", "predicted",
        res.alias("residual"), F.abs(res).alias("abs_residual"),
        F.when(F.abs("actual") > 1e-9, res / F.abs("actual") * 100.0).alias("pct_error"),
        "bootstrap_std",
    )


def residual_histogram(residuals: DataFrame, bins: int = 60) -> DataFrame:
    bounds = _small(residuals.groupBy("model", "target").agg(F.min("residual").alias("_low"), F.max("residual").alias("_high")))
    joined = residuals.join(bounds, ["model", "target"])
    w = (F.col("_high") - F.col("_low")) / bins
    b = F.when(w == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("residual") - F.col("_low")) / w), F.lit(bins - 1))).cast("int")
    counted = joined.groupBy("model", "target", b.alias("bin"), F.col("_low"), w.alias("_w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    return counted.select(
        "model", "target", "bin", (F.col("_low") + F.col("bin") * F.col("_w")).alias("edge_low"),
        (F.col("_low") + F.col("bin") * F.col("_w") + F.col("_w")).alias("edge_high"), "n",
    ).orderBy("model", "target", "bin")


# ---------------------------------------------------------------- intervals
def interval_bounds(p: Column, q10: Column, q90: Column, f: Column) -> tuple[Column, Column]:
    ql = F.when(q10.isNotNull(), F.greatest(q10, F.lit(0.0)))
    qh = F.when(q90.isNotNull(), F.greatest(q90, F.lit(0.0)))
    lo = F.coalesce(p - f * (p - ql), F.lit(0.0))
    hi = F.coalesce(p + f * (qh - p), p)
    lo = F.greatest(lo, F.lit(0.0))
    hi = F.greatest(hi, lo)
    lo = F.least(lo, p)
    return lo, hi


def _factor_interval(a: Column, p: Column, q10: Column, q90: Column) -> tuple[Column, Column]:
    """[start, end] of the factors f at which lo(f) <= a <= hi(f) (bounds as in calibration)."""
    inf = F.lit(float("inf"))
    ninf = F.lit(float("-inf"))
    dl = p - F.greatest(q10, F.lit(0.0))
    dh = F.greatest(q90, F.lit(0.0)) - p
    # I1 = {f : p - f dl <= a}
    i1_lo = F.when(dl > 0, (p - a) / dl).when(dl < 0, ninf).otherwise(F.when(p <= a, ninf).otherwise(inf))
    i1_hi = F.when(dl < 0, (a - p) / (-dl)).when(dl > 0, inf).otherwise(F.when(p <= a, inf).otherwise(ninf))
    # I2 = {f : a <= p + f dh}
    i2_lo = F.when(dh > 0, (a - p) / dh).when(dh < 0, ninf).otherwise(F.when(a <= p, ninf).otherwise(inf))
    i2_hi = F.when(dh < 0, (p - a) / (-dh)).when(dh > 0, inf).otherwise(F.when(a <= p, inf).otherwise(ninf))
    start = F.when(a < 0, inf).when(a == 0, i1_lo).when((dl == 0) & (p == a), ninf) \
        .otherwise(F.greatest(i1_lo, i2_lo))
    end = F.when(a < 0, ninf).when(a == 0, i1_hi).when((dl == 0) & (p == a), inf) \
        .otherwise(F.least(i1_hi, i2_hi))
    return start, end


def calibration_rows(preds: DataFrame) -> DataFrame:
    return preds.where(
        (F.col("model") == "primary") & (F.col("split") == "calibration") & F.col("actual").isNotNull()
        & F.col("predicted").isNotNull() & F.col("q10").isNotNull() & F.col("q90").isNotNull())


def calibrate_interval_factor(spark: SparkSession, preds: DataFrame, nominal: float = NOMINAL,
                              accept: float = 0.798, f_min: float = 1.0, f_max: float = 6.0) -> DataFrame:
    """Smallest factor in [f_min, f_max] whose coverage reaches ``nominal``, per target.

    Coverage(f) counts rows whose covering interval [start, end] contains f.
    With A(f) = #{start <= f} and B(f) = #{end < f}, the answer is found by
    repeated exact selection of the (K + m)-th smallest start, m = B at the
    previous candidate; it stops when m no longer grows (crossed quantiles
    are the only rows with a finite end, so this takes one or two rounds).
    """
    rows = calibration_rows(preds)
    a, p = F.col("actual"), F.col("predicted")
    start, end = _factor_interval(a, p, F.col("q10"), F.col("q90"))
    spans = rows.select("target", start.alias("_s"), end.alias("_e")).cache()
    stats = spans.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("_s") <= f_min) & (F.col("_e") >= f_min)).alias("c1"),
    ).collect()
    usable = spans.where((F.col("_s") <= F.col("_e")) & (F.col("_e") >= f_min) & (F.col("_s") <= f_max)) \
        .select("target", F.greatest(F.col("_s"), F.lit(f_min)).alias("_s"), "_e")
    out = []
    for row in stats:
        target, n, c1 = row["target"], row["n"], row["c1"]
        raw_cov = c1 / n if n else None
        if not n:
            out.append((target, 1.0, None, None, 0))
            continue
        if raw_cov >= accept:
            out.append((target, f_min, 100.0 * raw_cov, 100.0 * raw_cov, n))
            continue
        k = -(-int(round(nominal * 1e6)) * n // 1_000_000)
        mine = usable.where(F.col("target") == target)
        m, factor = 0, None
        while True:
            kth = select_ranked(mine.withColumn("_g", F.lit(1)), ["_g"], "_s",
                                {"f": lambda tw, kk=k + m: F.lit(float(kk))}).first()
            candidate = kth["f"] if kth is not None else None
            if candidate is None or candidate > f_max:
                factor = f_max
                break
            m_new = mine.where(F.col("_e") < candidate).count()
            if m_new == m:
                factor = candidate
                break
            m = m_new
        covered = spans.where((F.col("target") == target) & (F.col("_s") <= factor) & (F.col("_e") >= factor)).count()
        out.append((target, float(factor), 100.0 * raw_cov, 100.0 * covered / n, n))
    spans.unpersist()
    without = {row["target"] for row in preds.select("target").distinct().collect()} - {row[0] for row in out}
    out += [(target, 1.0, None, None, 0) for target in sorted(without)]
    schema = "target string, factor double, raw_coverage_pct double, calibrated_coverage_pct double, n bigint"
    return spark.createDataFrame(out, schema)


def apply_interval(preds: DataFrame, factors: DataFrame) -> DataFrame:
    """Calibrated interval of each primary prediction with the target's factor."""
    rows = preds.where((F.col("model") == "primary") & F.col("predicted").isNotNull())
    joined = rows.join(F.broadcast(factors.select("target", "factor")), "target", "left")
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    lo, hi = interval_bounds(F.col("predicted"), F.col("q10"), F.col("q90"), f)
    return joined.select("prediction_id", "target", "predicted", lo.alias("lower"), hi.alias("upper"),
                         "actual", "split", "record_id")


def interval_coverage(intervals: DataFrame, nominal_pct: float = 80.0) -> DataFrame:
    test = intervals.where((F.col("split") == "test") & F.col("actual").isNotNull())
    width = (F.col("upper") - F.col("lower")).alias("_w")
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    agg = test.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.avg(inside.cast("double")) * 100.0).alias("coverage_pct"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    med = group_medians(test.select("target", width), ["target"], {"median_width": "_w"})
    return agg.join(med, "target", "left").select(
        "target", "n", "coverage_pct", "mean_width", "median_width",
        F.lit(nominal_pct).alias("nominal_pct"), (F.col("coverage_pct") - nominal_pct).alias("gap_pct"))


def calibration_table(intervals: DataFrame, n_bins: int = 10) -> DataFrame:
    test = intervals.where((F.col("split") == "test") & F.col("actual").isNotNull()) \
        .withColumn("_mid", (F.col("lower") + F.col("upper")) / 2.0)
    probs = {f"e{i}": i / n_bins for i in range(n_bins + 1)}
    edges = group_quantiles(test, ["target"], "_mid", probs).select(
        "target", F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(n_bins + 1)])).alias("_edges"))
    edges = _small(edges.where(F.size("_edges") >= 3))
    joined = test.join(edges, "target")
    inner = F.slice(F.col("_edges"), 2, F.size("_edges") - 2)
    b = F.size(F.filter(inner, lambda e: e <= F.col("_mid"))).cast("int")
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    agg = joined.groupBy("target", b.alias("bin")).agg(
        F.first("_edges").alias("_edges"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("_mid").alias("predicted_mid"), F.avg("actual").alias("actual_mean"),
        (F.avg(inside.cast("double")) * 100.0).alias("coverage_pct"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    return agg.select(
        "target", "bin", F.element_at("_edges", F.col("bin") + 1).alias("edge_low"),
        F.element_at("_edges", F.col("bin") + 2).alias("edge_high"), "n", "predicted_mid", "actual_mean",
        "coverage_pct", "mean_width").orderBy("target", "bin")


def model_comparison_deltas(metrics: DataFrame) -> DataFrame:
    test = metrics.where(F.col("split") == "test")
    targets = metrics.select("target").distinct()
    prim = test.where(F.col("model") == "primary").select("target", F.col("r2").alias("primary_r2"))
    comp = test.where(F.col("model") == "comparison").select("target", F.col("r2").alias("comparison_r2"))
    return targets.join(prim, "target", "left").join(comp, "target", "left").select(
        "target", "primary_r2", "comparison_r2",
        (F.col("comparison_r2") - F.col("primary_r2")).alias("delta")).orderBy("target")


def group_mean_baselines(preds: DataFrame) -> DataFrame:
    """Global, crop and state mean baselines fitted on calibration rows, scored on test rows."""
    prim = preds.where(F.col("model") == "primary")
    fit = prim.where((F.col("split") == "calibration") & F.col("actual").isNotNull())
    test = prim.where(F.col("split") == "test")
    g = _small(fit.groupBy("target").agg(F.avg("actual").alias("_global")))
    crop = _small(fit.groupBy("target", "crop").agg(F.avg("actual").alias("_crop")))
    state = _small(fit.groupBy("target", "state").agg(F.avg("actual").alias("_state")))
    joined = test.join(g, "target", "left").join(crop, ["target", "crop"], "left") \
        .join(state, ["target", "state"], "left")
    clip = lambda c: F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))
    parts = {
        "global_mean": clip(F.col("_global")),
        "crop_mean": clip(F.coalesce(F.col("_crop"), F.col("_global"))),
        "state_mean": clip(F.coalesce(F.col("_state"), F.col("_global"))),
    }
    long = joined.select("target", "actual", F.explode(F.array(*[
        F.struct(F.lit(k).alias("name"), v.alias("predicted")) for k, v in parts.items()])).alias("b")
    ).select("target", "actual", "b.name", "b.predicted")
    return long


def baseline_table(preds: DataFrame) -> DataFrame:
    base = group_mean_baselines(preds)
    models = preds.where(F.col("split") == "test").select(
        "target", "actual", F.col("model").alias("name"), "predicted")
    scored = regression_metrics(base.unionByName(models), keys=("target", "name"))
    return scored.select("target", "name", "r2", "rmse", "mae", "n").orderBy(
        "target", F.desc_nulls_last("r2"), "name")


def headline_metrics(preds: DataFrame, intervals: DataFrame) -> DataFrame:
    prim = preds.where(F.col("model") == "primary")
    test = prim.where(F.col("split") == "test")
    m = regression_metrics(test, ("target",)).select("target", "r2", "rmse", "mae", "smape")
    lm = log_scale_metrics(test, ("target",)).select("target", F.col("r2").alias("log_r2"))
    cov = interval_coverage(intervals).select("target", "coverage_pct")
    counts = prim.groupBy("target").agg(
        F.count_distinct(F.when(F.col("split") == "calibration", F.col("record_id"))).cast("bigint").alias("n_calibration"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("record_id"))).cast("bigint").alias("n_test"))
    return counts.join(m, "target", "left").join(lm, "target", "left").join(cov, "target", "left").select(
        "target", "r2", "log_r2", "rmse", "mae", "smape", "coverage_pct", "n_calibration", "n_test"
    ).orderBy("target")

