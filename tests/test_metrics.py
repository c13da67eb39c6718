"""Accuracy metrics, baselines and calibration tables against numpy, on predictions made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from fieldbook.operators import evaluation


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    n = 600
    actual = np.where(rng.random(n) < 0.1, 0.0, rng.lognormal(3, 1, n))
    df = pd.DataFrame({
        "prediction_id": range(n), "record_id": range(n), "model": rng.choice(["primary", "comparison"], n, p=[0.8, 0.2]), "target": "yield",
        "split": rng.choice(["calibration", "test"], n), "crop": rng.choice(["Jute", "Rice"], n), "state": rng.choice(["Assam", "Goa"], n),
        "actual": np.where(rng.random(n) < 0.05, np.nan, actual), "predicted": np.abs(actual + rng.normal(0, 8, n))})
    df["bootstrap_std"] = 1.0
    # Only calibration rows know this state.
    df.loc[df.split == "test", "state"] = df.state.where(df.record_id % 9 > 0, "Kerala")
    return df


@pytest.fixture(scope="module")
def predictions(spark, rows):
    return spark.createDataFrame(rows).replace(float("nan"), None).cache()


def plain(a, p):
    error, size, least = a - p, (np.abs(a) + np.abs(p)) / 2, 1e-6 * max(np.abs(a).mean(), 1)
    big, both = np.abs(a) > least, size > least
    return [len(a), np.sqrt((error ** 2).mean()), np.abs(error).mean(), 1 - (error ** 2).sum() / ((a - a.mean()) ** 2).sum(),
            100 * (np.abs(error) / np.abs(a))[big].mean(), 100 * (np.abs(error) / size)[both].mean(), p.mean() - a.mean()]


NAMES = ("n", "rmse", "mae", "r2", "mape", "smape", "bias")


def test_accuracy_on_both_scales(predictions, rows):
    known = rows.dropna(subset="actual").groupby(["model", "split"])
    for metrics, scale in ((evaluation.regression_metrics, lambda x: x), (evaluation.log_scale_metrics, np.log1p)):
        got = {(r.model, r.split): [r[n] for n in NAMES] for r in metrics(predictions).collect()}
        assert len(got) == 4
        for key, own in known:
            assert got[key] == pytest.approx(plain(scale(own.actual.to_numpy()), scale(own.predicted.to_numpy())))


def test_constant_values_have_no_r2(spark):
    same = spark.createDataFrame([("a", 2.0, 3.0), ("a", 2.0, 1.0)], "target string, actual double, predicted double")
    row = evaluation.regression_metrics(same, ("target",)).first()
    assert row.r2 is None and row.rmse == 1


def test_baselines_come_from_calibration_rows(predictions, rows):
    primary = rows[rows.model == "primary"].dropna(subset="actual")
    fit, test = primary[primary.split == "calibration"], primary[primary.split == "test"]
    mean = fit.actual.mean()
    guesses = {"global_mean": pd.Series(mean, test.index), **{f"{c}_mean": test[c].map(fit.groupby(c).actual.mean()).fillna(mean) for c in ("crop", "state")},
               "primary": test.predicted}
    got = {r.name: [r.n, r.rmse, r.mae, r.r2] for r in evaluation.baseline_table(predictions).select("name", "n", "rmse", "mae", "r2").toDF(
        "name", "n", "rmse", "mae", "r2").toPandas().itertuples()}
    for name, guess in guesses.items():
        assert got[name] == pytest.approx(plain(test.actual.to_numpy(), guess.to_numpy())[:4])
    assert set(got) == {*guesses, "comparison"}


def test_histogram_holds_every_residual(predictions, rows):
    own = rows[rows.model == "primary"].dropna(subset="actual")
    residual = (own.actual - own.predicted).to_numpy()
    count, edges = np.histogram(residual, 60)
    got = evaluation.residual_histogram(evaluation.residual_frame(predictions)).where("model = 'primary'").collect()
    assert {r.bin: r.n for r in got} == {i: c for i, c in enumerate(count) if c}
    assert [r.edge_low for r in got] == pytest.approx([edges[r.bin] for r in got])


def test_calibration_by_tenth_of_the_midpoint(spark, rows):
    test = rows[(rows.split == "test")].dropna(subset="actual").assign(lower=lambda d: d.predicted * 0.8, upper=lambda d: d.predicted * 1.3)
    middle = (test.lower + test.upper) / 2
    edges = np.quantile(middle, np.linspace(0, 1, 11))
    bins = np.searchsorted(edges[1:-1], middle, "right")
    inside = (test.lower <= test.actual) & (test.actual <= test.upper)
    got = {r.bin: (r.n, r.predicted_mid, r.coverage_pct) for r in evaluation.calibration_table(spark.createDataFrame(test)).collect()}
    assert len(got) == 10
    for b, own in got.items():
        assert own == pytest.approx(((bins == b).sum(), middle[bins == b].mean(), 100 * inside[bins == b].mean()))
    cover = evaluation.interval_coverage(spark.createDataFrame(test)).first()
    assert [cover.coverage_pct, cover.median_width] == pytest.approx([100 * inside.mean(), (test.upper - test.lower).median()])
