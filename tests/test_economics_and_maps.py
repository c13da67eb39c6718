"""Prices, profits and maps on cases worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import economics, geo, splits

REQUESTS = ("request_id long, crop string, year int, price_override double, cost_override double, price_shift_pct double")
OUTPUTS = ("output_id long, request_id long, model_version string, issued_at timestamp, yield_point double, yield_lower double, yield_upper double, "
           "cost_point double, cost_lower double, cost_upper double")


@pytest.fixture(scope="module")
def tables(spark):
    requests = [(1, " Paddy ", 2014, None, None, 10.0), (1, " Paddy ", 2014, None, None, 10.0), (2, "Wheat", 2001, None, 500.0, None), (3, "Rice", 2010, 50.0, None, -20.0),
                (4, "Rice", 2010, None, None, None)]
    outputs = [(1, 1, "2024.01", 10, 7.0, 1.0, 9.0, 1.0), (2, 1, "2024.02", 20, 10.0, 5.0, 15.0, 20_240.0), (3, 2, "2024.01", 10, 4.0, None, None, 9.0),
               (4, 3, "2024.01", 10, 0.0, 0.0, 0.0, 100.0)]
    rows = [(o, r, v, None, y, low, high, c, None, None) for o, r, v, _, y, low, high, c in outputs]
    issued = spark.createDataFrame(rows, OUTPUTS).withColumn("issued_at", F.timestamp_seconds(F.col("output_id") * 1000))
    return spark.createDataFrame(requests, REQUESTS), issued


def test_profit_of_the_current_forecast(tables):
    got = {r.request_id: r for r in economics.assess_profitability(*tables).collect()}
    assert set(got) == {1, 2, 3}
    first = got[1]  # the later output, at 2300 a quintal and 10 % more
    assert [first.price_per_quintal, first.revenue, first.profit, first.margin_pct] == pytest.approx([2530, 25_300, 5060, 20])
    assert [first.break_even_price, first.break_even_yield, first.profit_low, first.profit_high] == pytest.approx([2024, 8, -7590, 17_710])
    assert [first.breakeven_risk, first.tonnes] == pytest.approx([0.3, 0.5])
    second = got[2]  # the oldest price is 45 % of today's; the user's own cost counts
    assert [second.price_per_quintal, second.profit] == pytest.approx([2275 * 0.45, 4 * 2275 * 0.45 - 500])
    assert second.profit_low is None and second.breakeven_risk is None
    third = got[3]  # no harvest, and a price that the user gave
    assert third.price_per_quintal == 50 and third.profit == -100 and third.margin_pct is None and third.break_even_price is None


def test_price_shifts_and_waterfall(tables):
    shifts = {r.shift_pct: r.profit for r in economics.price_sensitivity(*tables).where("request_id = 1").collect()}
    assert shifts == pytest.approx({s: 10 * 2300 * (1 + s / 100) - 20_240 for s in (-20, -10, 0, 10, 20)})
    steps = economics.profit_waterfall(economics.assess_profitability(*tables)).where("request_id = 1").orderBy("step").collect()
    assert [r.amount for r in steps] == pytest.approx([25_300, -20_240, 5060])


@pytest.fixture(scope="module")
def features(spark):
    ring = lambda x: [[[x, 0.0], [x + 1.00049, 0.0], [x, 1.0], [x, 0.0]]]
    shape = lambda kind, coordinates: json.dumps({"type": kind, "coordinates": coordinates})
    return spark.createDataFrame([
        (2, {"st_nm": "", "NAME_1": "Orissa"}, shape("Polygon", ring(5.0))), (1, {"st_nm": "ODISHA"}, shape("MultiPolygon", [ring(1.0), ring(3.0)])),
        (3, {"name": "Kerala"}, shape("Polygon", ring(7.0))), (4, {"name": "Atlantis"}, shape("Polygon", ring(8.0))), (5, {"name": "Atlantis"}, shape("Point", [1, 2])),
        (6, {"district": "x"}, shape("Polygon", ring(9.0)))], "feature_id long, properties map<string,string>, geometry string")


def test_states_of_a_map(features):
    named = geo.harmonise(features)
    got = {r.feature_id: (r.canonical_name, r.n_unmatched_same_raw) for r in named.collect()}
    assert got == {1: ("Odisha", 0), 2: ("Odisha", 0), 3: ("Kerala", 0), 4: (None, 2), 5: (None, 2), 6: (None, 1)}
    states = {r.canonical_name: r for r in geo.dissolve(named).collect()}
    assert {s: (r.n_features, r.n_polygons) for s, r in states.items()} == {"Odisha": (2, 3), "Kerala": (1, 1)}
    assert [p[0][0][0] for p in states["Odisha"].polygons] == [1, 3, 5] and states["Odisha"].polygons[0][0][1] == [2.0, 0.0]


def test_map_against_the_panel(spark, features):
    names = geo.state_names(geo.harmonise(features))
    row = geo.coverage(spark.createDataFrame([("Odisha ",), ("Goa",), ("Assam",), (None,)], "state string"), names).first()
    assert (row.n_data_states, row.n_map_states, row.n_matched, row.matched, row.unmatched) == (3, 2, 1, ["Odisha"], ["Assam", "Goa"])
    assert row.coverage_pct == pytest.approx(100 / 3)
    values = spark.createDataFrame([("Odisha", 4.0), ("Goa", 1.0)], "dimension_value string, production_quintals double")
    assert {r.canonical_name: r.value for r in geo.choropleth(names, values).collect()} == {"Odisha": 4.0, "Kerala": None}


def test_splits_keep_their_shares_and_folds(spark):
    rows = spark.range(20_000).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"), (2001 + F.col("id") % 10).alias("year"))
    share = lambda df, condition: df.where(condition).count() / 20_000
    drawn = splits.calibration_split(splits.random_split(rows))
    assert share(drawn, "role = 'test'") == pytest.approx(0.2, abs=0.015) and share(drawn, "role = 'calibration'") == pytest.approx(0.12, abs=0.012)
    assert sorted(drawn.repartition(9).collect()) == sorted(drawn.collect())
    late = splits.chronological_split(rows)
    assert late.where("split = 'test'").select("year").distinct().count() == 2 and late.where("split = 'test' and year <= cutoff").count() == 0
    folds = [r["count"] for r in splits.kfold(rows).groupBy("fold").count().collect()]
    assert len(folds) == 5 and min(folds) > 3800
    assert splits.bootstrap(rows, 3).agg(F.sum("multiplicity")).first()[0] / 20_000 == pytest.approx(1, abs=0.03)
