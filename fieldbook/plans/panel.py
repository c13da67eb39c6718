"""The stored panel tables that every query starts from.

* ``annotated_returns``: distinct return lines, parsed, with one flag per drop reason.
* ``clean_returns``: the clean panel (lines passing every check).
* ``prepared_panel``: clean panel + model features + within-crop outlier flag.
* ``usable_panel``: prepared panel without outliers (input of roll-ups and ranking).
* ``annotated_district``, ``clean_district``: the same for the second source.

* ``file_totals``: size, arrival and fingerprint sums of every delivered file.

Returns are parsed, cleaned and summed up file by file (see
:func:`fieldbook.session.grown_table`), so a delivery costs no more than its own
lines. The other tables are written once for each state of the delivered files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import ingest, quality
from fieldbook.session import data_files, derived_table, grown_table, table_home
from fieldbook.sources import tables
from fieldbook.sources.fingerprint import fingerprint_columns

#: To be raised when a rule of cleaning or flagging changes, so that stored panels are built anew.
RULES_VERSION = 3
RETURNS, DISTRICT = "crop_returns", "district_returns"


def stored(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame], sources=(RETURNS,)) -> DataFrame:
    """The table ``name``, derived from the delivered tables ``sources`` and written once for each state of them."""
    return derived_table(spark, f"{name}-{RULES_VERSION}", tuple(tables.table_path(data_dir, s) for s in sources), build)


def _grown(spark: SparkSession, data_dir: str, name: str, build, files: dict[str, str] | None = None) -> list[str]:
    source = tables.table_path(data_dir, RETURNS)
    return grown_table(spark, table_home(spark, f"{name}-{RULES_VERSION}", source), files or data_files(spark, source), build)


def _parsed(spark: SparkSession, data_dir: str) -> list[str]:
    def build(paths: list[str], earlier: DataFrame | None) -> DataFrame:
        raw = ingest.to_canonical(spark.read.parquet(*paths).drop("received_at"))
        lines = ingest.single_lines(raw)
        if earlier is not None:
            # A line may have been stored before, when its file was delivered in parts that overlap.
            again = earlier.select("source_file", "line_no").join(F.broadcast(raw.select("source_file").distinct()), "source_file", "left_semi")
            lines = lines.join(again, ["source_file", "line_no"], "left_anti")
        return ingest.annotate(lines, vocabulary=raw)

    return _grown(spark, data_dir, "parsed-returns", build)


def annotated_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(*_parsed(spark, data_dir))


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = {part: part for part in _parsed(spark, data_dir)}
    return spark.read.parquet(*_grown(spark, data_dir, "clean-panel", lambda paths, _: ingest.clean_panel(spark.read.parquet(*paths)), parts))


def file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``source_file``, and once for each delivery of it: ``n_rows``, ``s1`` and ``s2`` of the fingerprint, first and last arrival."""
    def build(paths: list[str], _: DataFrame | None) -> DataFrame:
        raw = spark.read.parquet(*paths)
        return raw.groupBy("source_file").agg(*fingerprint_columns(raw), F.min("received_at").alias("first_received"),
                                              F.max("received_at").alias("last_received"))

    return spark.read.parquet(*_grown(spark, data_dir, "file-totals", build))


def annotated_district(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        raw = tables.district_returns(spark, data_dir)
        return ingest.annotate(ingest.to_canonical(
            raw, key_columns=(), key_aliases={"sheet": "source_file", "row_no": "line_no"}))
    return stored(spark, data_dir, "parsed-district-returns", build, (DISTRICT,))


def clean_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(spark, data_dir, "clean-district-panel",
                  lambda: ingest.clean_panel(annotated_district(spark, data_dir)), (DISTRICT,))


def prepared_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel with features and outlier flags: the table that roll-ups and rankings read."""
    return stored(spark, data_dir, "prepared-panel", lambda: quality.prepare(clean_returns(spark, data_dir)))


def usable_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_view(prepared_panel(spark, data_dir))
