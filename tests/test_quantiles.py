"""Exact group order statistics against numpy on skewed, tied, signed and null data."""

import numpy as np
import pandas as pd

from fieldbook.operators import quantiles as Q


def _frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    # a hot group with most rows, heavy ties and a wide range of magnitudes
    for v in rng.lognormal(3, 2, 3000):
        rows.append(("hot", float(v), float(rng.integers(1, 4))))
    for v in [5.0] * 500 + [-2.5, 0.0, -0.0, 1e-300, 7.25]:
        rows.append(("hot", v, 1.0))
    rows += [("single", 3.0, 1.0), ("pair", 1.0, 1.0), ("pair", 2.0, 3.0)]
    rows += [("neg", float(v), 1.0) for v in rng.normal(-50, 20, 301)]
    rows += [("nulls", None, 1.0), ("nulls", 4.0, 1.0), ("nulls", float("nan"), 1.0)]
    rows += [(None, 10.0, 1.0), (None, 30.0, 1.0)]
    return rows, spark.createDataFrame(rows, "g string, x double, w double")


def test_quantiles_match_numpy(spark):
    rows, df = _frame(spark)
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q01": 0.01, "q99": 0.99}
    got = {r["g"]: r for r in Q.group_quantiles(df, ["g"], "x", probs).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "w"]).dropna(subset=["x"])
    for g, part in pdf.groupby("g", dropna=False):
        for name, q in probs.items():
            expected = float(np.quantile(part["x"].to_numpy(), q))
            key = None if (isinstance(g, float) and np.isnan(g)) else g
            assert np.isclose(got[key][name], expected, rtol=1e-12, atol=0), (g, name)


def test_crowded_bins_are_split(spark, monkeypatch):
    rows, df = _frame(spark)
    whole = sorted(Q.group_quantiles(df, ["g"], "x", {"q": 0.37}).collect(), key=str)
    monkeypatch.setattr(Q, "SORTED_ROWS", 0)
    assert sorted(Q.group_quantiles(df, ["g"], "x", {"q": 0.37}).collect(), key=str) == whole


def test_weighted_lower_median(spark):
    rows, df = _frame(spark)
    got = {r["g"]: r["m"] for r in Q.weighted_lower_median(df, ["g"], "x", "w", "m").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "w"]).dropna(subset=["x"])
    for g, part in pdf.groupby("g", dropna=False):
        part = part.sort_values("x", kind="stable")
        cw = part["w"].cumsum().to_numpy()
        expected = part["x"].to_numpy()[np.argmax(cw >= 0.5 * part["w"].sum())]
        key = None if (isinstance(g, float) and np.isnan(g)) else g
        assert got[key] == expected, g


def test_group_medians_two_columns(spark):
    df = spark.createDataFrame([("a", 1.0, 10.0), ("a", 2.0, 30.0), ("a", 4.0, None), ("b", 5.0, 7.0)],
                               "g string, x double, y double")
    got = {r["g"]: (r["mx"], r["my"]) for r in Q.group_medians(df, ["g"], {"mx": "x", "my": "y"}).collect()}
    assert got == {"a": (2.0, 20.0), "b": (5.0, 7.0)}
