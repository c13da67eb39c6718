"""Studies of models on small numbers made up for the tests, and assessment of arriving forecasts."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fieldbook.operators import evaluation, forecasting, model_studies, splits


@pytest.fixture(scope="module")
def vectors(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        x = [rng.uniform(0, 2), rng.uniform(-1, 1), float(rng.randrange(2))]
        label = 2 + x[0] - 0.5 * x[1] + rng.gauss(0, 0.05)
        rows.append(("made-up", i, "test" if i % 5 == 0 else "fit", math.expm1(label), label, Vectors.dense(x)))
    return spark.createDataFrame(rows, ["source_file", "line_no", "role", "actual", "label", "features"]).cache()


def test_contributions_add_up_to_the_linear_prediction(vectors):
    model, means, _, _ = model_studies.fit_linear(vectors)
    weights = model.coefficients.toArray().tolist()
    assert weights == pytest.approx([1, -0.5, 0], abs=0.05)
    columns = ["quantity", "year", "quantity"]
    test = vectors.where("role = 'test'")
    parts = model_studies.contributions(test.select("line_no", "features"), columns, weights, means, len(forecasting.FEATURES))
    bias = model.intercept + sum(w * m for w, m in zip(weights, means))
    total = {r.line_no: r.s + bias for r in parts.groupBy("line_no").agg(F.sum("contribution").alias("s")).collect()}
    assert total == pytest.approx({r.line_no: r.prediction for r in model.transform(test).collect()})
    first = parts.where("rank = 1").join(parts.where("rank = 2"), "line_no").collect()
    assert len(first) == test.count() and all(abs(r[2]) >= abs(r[6]) for r in first)


def test_forest_predicts_unseen_rows(vectors):
    assert evaluation.regression_metrics(model_studies.second_learner(vectors, trees=10), ()).first().r2 > 0.8


def test_band_of_predictions(spark):
    values = [4.0, 1.0, 9.0, 2.0, 30.0]
    row = spark.createDataFrame([(values,)], "p array<double>").select(*model_studies.band(F.col("p"), 5)).first()
    assert list(row) == pytest.approx([np.percentile(values, 10), np.percentile(values, 90), np.std(values, ddof=1)])


def test_resamples_drawn_together_equal_those_drawn_alone(spark):
    rows = spark.range(500).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
    together = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda m: splits.bootstrap_multiplicity(m))
    alone = F.array(*[splits.bootstrap_multiplicity(m) for m in range(3)])
    assert rows.where(together != alone).count() == 0


def test_shuffling_moves_one_feature_and_keeps_its_values(spark):
    rows = spark.range(50).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"),
                                  *[F.col("id").alias(c) for c in forecasting.FEATURES])
    got = model_studies.shuffled_samples(rows, repeats=2, cap=30).collect()
    assert len(got) == 2 * 30 * (1 + len(forecasting.FEATURES))
    for feature in (None, *forecasting.FEATURES):
        own = [r for r in got if r.feature == feature and r.repeat == 1]
        for c in forecasting.FEATURES:
            assert all(r[c] == r.line_no for r in own) == (c != feature)
            assert sorted(r[c] for r in own) == sorted(r.line_no for r in own)


def test_the_linear_model_keeps_no_copies_of_its_rows(spark, monkeypatch):
    rows = [("f", i, "fit", float(i % 10 + 2 * (i % 7)), Vectors.dense(i % 10, i % 7)) for i in range(300)]
    vectors = spark.createDataFrame(rows, ["source_file", "line_no", "role", "label", "features"])
    kept, cache = [], type(vectors).cache
    monkeypatch.setattr(type(vectors), "cache", lambda df: kept.append(df) or cache(df))
    model, means, mix, strength = model_studies.fit_linear(vectors)
    assert not kept
    assert (mix, strength) == (0.1, 0.001)
    assert model.coefficients.toArray() == pytest.approx([1, 2], abs=0.01)
    assert means == pytest.approx([4.5, sum(i % 7 for i in range(300)) / 300])
