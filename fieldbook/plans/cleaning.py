"""Cleaning and audit queries: spelling maps, the clean panel and its audit trail.

Each function takes (spark, data_dir) plus optional parameters and returns a
lazy DataFrame over the tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import ingest, spelling
from fieldbook.plans import panel
from fieldbook.sources import tables
from fieldbook.sources.fingerprint import fingerprint


def _col(spark, data_dir, table, column) -> DataFrame:
    return tables.read_table(spark, data_dir, table, [column])


def state_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "state"),
        _col(spark, data_dir, "district_returns", "state_name"),
        _col(spark, data_dir, "forecast_requests", "state"),
    )
    return spelling.state_spelling_map(raw)


def crop_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "crop"),
        _col(spark, data_dir, "district_returns", "crop_name"),
        _col(spark, data_dir, "forecast_requests", "crop"),
    )
    return spelling.crop_spelling_map(raw)


def unit_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.unit_spelling_map(spelling.distinct_raw(_col(spark, data_dir, "crop_returns", "unit")))


def season_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "season"),
        _col(spark, data_dir, "forecast_requests", "season"),
    )
    return spelling.season_spelling_map(raw)


def zone_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "recommended_zone"),
        _col(spark, data_dir, "district_returns", "district"),
        _col(spark, data_dir, "forecast_requests", "recommended_zone"),
    )
    return spelling.zone_spelling_map(raw)


def variety_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "variety"),
        _col(spark, data_dir, "forecast_requests", "variety"),
    )
    return spelling.variety_class_map(raw)


def year_parse_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        _col(spark, data_dir, "crop_returns", "year"),
        _col(spark, data_dir, "district_returns", "crop_year"),
    )
    return spelling.year_parse_map(raw)


def amount_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spelling.distinct_raw(
        *[_col(spark, data_dir, "crop_returns", c) for c in ("quantity", "production", "cost")],
        *[_col(spark, data_dir, "district_returns", c) for c in ("area_hectares", "output", "cost_of_cultivation")],
    )
    return spelling.amount_text_parse(raw)


def unknown_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.crop_returns(spark, data_dir, ["source_file", "line_no", "state"]) \
        .dropDuplicates(["source_file", "line_no"])
    return ingest.unknown_state_names(lines)


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {
        "crop_returns": tables.crop_returns(spark, data_dir).columns,
        "district_returns": tables.district_returns(spark, data_dir).columns,
    }
    return ingest.header_resolution(spark, names)


def ingest_crop_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingestion job: writes the clean panel and its audit tables, and returns the panel.

    The audit tables are the quarantined lines with their reasons, the counts by drop
    reason, the one-row quality report and the provenance record.
    """
    clean = panel.clean_returns(spark, data_dir)
    for write in (quarantined_returns, drop_reason_counts, ingest_quality_report, returns_provenance):
        write(spark, data_dir)
    return clean


def quarantined_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.stored(spark, data_dir, "quarantined-returns",
                        lambda: ingest.quarantine(panel.annotated_returns(spark, data_dir)))


def ingest_district_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the second source, writes its audit and unmapped headers, and adds it to the panel of both sources."""
    audits = {
        "district-quality-report": lambda: ingest.quality_report(panel.annotated_district(spark, data_dir)),
        "district-quarantined": lambda: ingest.quarantine(panel.annotated_district(spark, data_dir)),
        "district-unmapped-headers": lambda: header_resolution(spark, data_dir).where(
            "table_name = 'district_returns' and canonical is null").select("header", "header_key"),
    }
    for name, build in audits.items():
        panel.stored(spark, data_dir, name, build, (panel.DISTRICT,))
    union_panel_sources(spark, data_dir)
    return panel.clean_district(spark, data_dir)


def union_panel_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    both = lambda: panel.clean_returns(spark, data_dir).unionByName(panel.clean_district(spark, data_dir))
    return panel.stored(spark, data_dir, "panel-of-both-sources", both, (panel.RETURNS, panel.DISTRICT)).select(
        "source_file", "line_no", "state", "crop", "year", "quantity", "production_quintals", "cost")


def drop_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.stored(spark, data_dir, "drop-reasons",
                        lambda: ingest.drop_reason_counts(panel.annotated_returns(spark, data_dir)))


def coercion_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.coercion_failure_counts(panel.annotated_returns(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.stored(spark, data_dir, "quality-report",
                        lambda: ingest.quality_report(panel.annotated_returns(spark, data_dir)))


def unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.unit_histogram(panel.clean_returns(spark, data_dir))


def panel_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of all delivered returns, from the stored sums of their files."""
    return fingerprint(panel.file_totals(spark, data_dir), tables.crop_returns(spark, data_dir).columns)


def returns_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that ties the clean panel to its input; ``loaded_at`` is when the panel's record was written."""
    return panel.stored(spark, data_dir, "provenance", lambda: _provenance(spark, data_dir))


def _provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = panel.file_totals(spark, data_dir).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count_distinct("source_file").cast("bigint").alias("n_files"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    clean = panel.clean_returns(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("rows_clean"))
    digest = panel_fingerprint(spark, data_dir).select("fingerprint")
    return counts.crossJoin(clean).crossJoin(digest).select(
        F.lit("crop_returns").alias("source"), "rows_raw", "rows_clean", "n_files", "first_received",
        "last_received", "fingerprint", F.current_timestamp().alias("loaded_at"),
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    reasons = drop_reason_counts(spark, data_dir).filter(F.col("reason") != "total").agg(
        F.map_from_entries(F.collect_list(F.struct("reason", "n_rows"))).alias("dropped_reasons"))
    record = returns_provenance(spark, data_dir).select("source", "fingerprint")
    return ingest_quality_report(spark, data_dir).crossJoin(reasons).crossJoin(record).select(
        "rows_in", "rows_out", F.col("rows_dropped"),
        F.coalesce("dropped_reasons", F.create_map().cast("map<string,bigint>")).alias("dropped_reasons"),
        F.col("unit_counts").alias("normalised_units"), "source", "fingerprint",
    )
