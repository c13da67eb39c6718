"""Model features, training and forecasts."""

import pytest

from fieldbook.operators import forecasting
from fieldbook.plans import models, panel


def test_a_leaking_feature_stops_the_job():
    with pytest.raises(ValueError, match="cost_per_unit"):
        forecasting.check_leakage((*forecasting.FEATURES, "cost_per_unit"))


def test_target_means_of_other_folds(spark):
    rows = [("a", 0, 1.0), ("a", 1, 3.0), ("a", 1, 5.0), ("b", 0, 10.0), ("b", 1, 14.0), (None, 0, 2.0)]
    df = spark.createDataFrame(rows, "crop string, fold int, y double")
    got = {(r.value, r.fold): r.encoding for r in forecasting.target_means(df, "crop", "y", True).collect()}
    for value, fold in {(r[0], r[1]) for r in rows}:
        others = [y for _, f, y in rows if f != fold]
        own = [y for v, f, y in rows if f != fold and v == value]
        mean = lambda x: sum(x) / len(x)
        spread = lambda x: mean([(y - mean(x)) ** 2 for y in x])
        share = len(own) / (len(own) + spread(own) / spread(others)) if own else 0
        assert got[value, fold] == pytest.approx(share * (mean(own) if own else 0) + (1 - share) * mean(others))


def test_roles_need_no_copy_of_the_panel(spark, sf_small):
    assert set(models.with_roles(spark, sf_small).inputFiles()) == set(panel.prepared_panel(spark, sf_small).inputFiles())
