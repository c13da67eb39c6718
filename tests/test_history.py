"""Changes over time against the same figures worked out by hand or by simpler queries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import economics


def table(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_one_reissued_forecast(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, "Rice", 2014, 10.0, None, None)] * 2 + [(2, "Rice", 2014, 10.0, None, None)],
                                     "request_id long, crop string, year int, price_override double, cost_override double, price_shift_pct double")
    outputs = [(7, 1, "b", at, 50.0, 600.0), (8, 1, "a", at, 100.0, 500.0), (8, 1, "a", at, 100.0, 500.0), (6, 1, "c", at - dt.timedelta(1), 1.0, 1.0), (9, 2, "a", at, 1.0, 1.0)]
    outputs = table(spark, tmp_path / "o", outputs, "output_id long, request_id long, model_version string, issued_at timestamp, yield_point double, cost_point double")
    bounds = [F.lit(None).cast("double").alias(c) for c in ("yield_lower", "yield_upper", "cost_lower", "cost_upper")]
    assert [tuple(r) for r in economics.reissued_changes(requests, outputs.select("*", *bounds)).collect()] == [(1, "a", "b", -50, pytest.approx(20), 500, -100, True)]
