"""Interval factor search against a brute-force coverage scan over every candidate factor."""

import os

import numpy as np
import pandas as pd

from fieldbook.operators import evaluation


def _coverage(df, f):
    p, a = df["predicted"].to_numpy(), df["actual"].to_numpy()
    ql, qh = np.maximum(df["q10"].to_numpy(), 0), np.maximum(df["q90"].to_numpy(), 0)
    lo = np.maximum(p - f * (p - ql), 0)
    hi = np.maximum(p + f * (qh - p), lo)
    return np.mean((lo <= a) & (a <= hi))


def _brute_factor(df):
    if _coverage(df, 1.0) >= 0.798:
        return 1.0
    p, a = df["predicted"].to_numpy(), df["actual"].to_numpy()
    ql, qh = np.maximum(df["q10"].to_numpy(), 0), np.maximum(df["q90"].to_numpy(), 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cands = np.concatenate([(p - a) / (p - ql), (a - p) / (qh - p), [1.0, 6.0]])
    cands = np.unique(cands[np.isfinite(cands) & (cands >= 1.0) & (cands <= 6.0)])
    for f in cands:
        if _coverage(df, f) >= 0.8:
            return float(f)
    return 6.0


def test_factor_matches_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "holdout_predictions.parquet")
    preds = spark.read.parquet(path)
    got = {r.target: r for r in evaluation.calibrate_interval_factor(spark, preds).collect()}
    pdf = pd.read_parquet(path)
    rows = pdf[(pdf.model == "primary") & (pdf.split == "calibration")].dropna(
        subset=["actual", "predicted", "q10", "q90"])
    for target, part in rows.groupby("target"):
        expected = _brute_factor(part)
        assert np.isclose(got[target].factor, expected, rtol=1e-12), target
        assert got[target].n == len(part)
        assert np.isclose(got[target].calibrated_coverage_pct, 100 * _coverage(part, expected))


def test_apply_interval_order_of_clips(spark):
    preds = spark.createDataFrame(
        [(1, "yield", "primary", "test", 10.0, 12.0, 8.0, 15.0, 1),
         (2, "yield", "primary", "test", 0.0, 5.0, None, None, 2),
         (3, "yield", "primary", "test", 3.0, 2.0, 4.0, 9.0, 3)],
        "prediction_id long, target string, model string, split string, actual double, predicted double, "
        "q10 double, q90 double, record_id long")
    factors = spark.createDataFrame([("yield", 2.0)], "target string, factor double")
    got = {r.prediction_id: (r.lower, r.upper) for r in evaluation.apply_interval(preds, factors).collect()}
    assert got[1] == (4.0, 18.0)
    assert got[2] == (0.0, 5.0)
    assert got[3] == (2.0, 16.0)
