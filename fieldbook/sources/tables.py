"""Readers of the delivered tables.

Every reader names its columns so Catalyst prunes the Parquet scan to them;
filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


CROP_RETURN_COLUMNS = (
    "source_file", "line_no", "received_at", "crop", "variety", "state", "quantity",
    "production", "season", "unit", "cost", "recommended_zone", "year",
)


def crop_returns(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "crop_returns", columns)


def district_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_returns")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def forecast_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_outputs")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_features")
