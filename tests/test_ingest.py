"""Ingestion on hand-made lines (made up for the test) and invariants on the odd tables."""

import os

from pyspark.sql import functions as F

from fieldbook.operators import ingest
from fieldbook.plans import cleaning, panel

COLS = ("source_file", "line_no", "crop", "variety", "state", "quantity", "production", "season",
        "unit", "cost", "recommended_zone", "year")
# Invented return lines covering padding, aliases, tokens, units and bad numbers.
LINES = [
    ("a.csv", 2, " paddy ", "Pusa Basmati 1121", "Orissa", "2.0", "40", "Kharif", "Tons", "Rs. 12,000", "mandal - anand", "2009-10"),
    ("a.csv", 2, " paddy ", "Pusa Basmati 1121", "Orissa", "2.0", "40", "Kharif", "Tons", "Rs. 12,000", "mandal - anand", "2009-10"),
    ("a.csv", 3, "Wheat", None, "Punjab", "0", "10", "Rabi", "Quintals", "500", "Punjab", "2010"),
    ("a.csv", 4, "Wheat", None, "-", "1", "10", None, None, "500", None, "1700"),
    ("a.csv", 5, "Corn", "HD-2967", "J&K", "abc", "*", "Zaid", "kg", "n/a", "Block: Kheda", "FY 2011"),
    ("b.csv", 2, "Sugar Cane", "Local", "tamil nadu", "1,234.50", "2469", "Whole Year", "bundles", "₹100", "X Mandal", None),
]


def _lines(spark):
    return spark.createDataFrame(LINES, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in COLS))


def test_clean_panel_rows(spark):
    annotated = ingest.annotate(ingest.distinct_lines(ingest.to_canonical(_lines(spark))))
    clean = {(r.source_file, r.line_no): r for r in ingest.clean_panel(annotated).collect()}
    assert set(clean) == {("a.csv", 2), ("b.csv", 2)}
    r = clean[("a.csv", 2)]
    assert (r.crop, r.state, r.unit, r.year, r.season_name) == ("Rice", "Odisha", "Tons", 2009, "Kharif")
    assert (r.production_quintals, r.cost, r.cost_per_unit, r.production_efficiency) == (800.0, 12000.0, 6000.0, 400.0)
    assert (r.recommended_zone, r.zone_scope, r.zone_name, r.variety_class) == ("Mandal - Anand", "Mandal", "Anand", "Basmati")
    s = clean[("b.csv", 2)]
    assert (s.crop, s.crop_group, s.quantity, s.unit, s.production_quintals, s.year) == (
        "Sugarcane", "Cash Crops", 1234.5, "Bundles", 4938.0, 2007)
    assert (s.recommended_zone, s.season_duration, s.variety) == ("Mandal - X", "Long", "Local")
    reasons = {r.reason: r.n_rows for r in ingest.drop_reason_counts(annotated).collect()}
    assert reasons == {"nonpositive_quantity": 1, "missing_state": 1, "missing_quantity": 1,
                       "missing_production": 1, "missing_cost": 1, "total": 3}
    failed = {r.column_name: r.n_failed for r in ingest.coercion_failure_counts(annotated).collect()}
    assert failed == {"quantity": 1}
    report = ingest.quality_report(annotated).first()
    assert (report.rows_in, report.rows_out, report.rows_dropped) == (5, 2, 3)
    assert report.unit_counts == {"Tons": 1, "Bundles": 1}


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("x", 1, "foo")], "source_file string, line_no bigint, bar string")
    try:
        ingest.to_canonical(df)
    except ingest.MissingColumnsError as err:
        assert "crop" in str(err)
    else:
        raise AssertionError("expected a missing-column error")


def test_odd_tables_invariants(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    clean = panel.clean_returns(spark, data_dir)
    keys = clean.groupBy("source_file", "line_no").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    report = cleaning.ingest_quality_report(spark, data_dir).first()
    assert report.rows_out == clean.count()
    assert report.rows_in == spark.read.parquet(f"{data_dir}/crop_returns.parquet") \
        .select("source_file", "line_no").distinct().count()
    reasons = {r.reason: r.n_rows for r in cleaning.drop_reason_counts(spark, data_dir).collect()}
    assert reasons["total"] == report.rows_dropped
    assert reasons["total"] <= sum(v for k, v in reasons.items() if k != "total")
    bad = clean.filter((F.col("quantity") <= 0) | F.col("cost").isNull() | (F.col("state") == ""))
    assert bad.count() == 0
    district = cleaning.ingest_district_returns(spark, data_dir)
    assert district.columns == clean.columns


def test_lines_are_dealt_out_by_key_before_copies_are_removed(spark):
    """Hardly any line is a copy, so a hash table of all lines of a task would only spill."""
    distinct = ingest.distinct_lines(ingest.to_canonical(_lines(spark)))
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_spellings_go_to_the_lines(spark, monkeypatch):
    """Whatever Spark takes for small, no line is moved to meet its spelling; a column with too many is read line by line."""
    lines = ingest.to_canonical(_lines(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = ingest.annotate(lines)
        assert "SortMergeJoin" not in sent._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(ingest, "SENT_SPELLINGS", 2)
    by_line = ingest.annotate(lines)
    assert "Join" not in by_line._jdf.queryExecution().executedPlan().toString()
    assert sorted(by_line.select(sent.columns).collect(), key=str) == sorted(sent.collect(), key=str)


def test_only_repeated_lines_are_moved(spark, monkeypatch):
    lines = ingest.to_canonical(_lines(spark))
    # Made up for the test: a line with the key of another one and other texts stays.
    lines = lines.unionByName(lines.where("line_no = 3").withColumn("raw_state", F.lit("Kerala")))
    expected = sorted(ingest.distinct_lines(lines).collect(), key=str)
    monkeypatch.setattr(ingest, "DEALT_LINES", 0)
    assert sorted(ingest.single_lines(lines).collect(), key=str) == expected and len(expected) == 6
    monkeypatch.setattr(ingest, "SENT_KEYS", 0)
    assert sorted(ingest.single_lines(lines).collect(), key=str) == expected
