"""Deliveries that arrive one after the other, against a panel that is built at once."""

import os

import pytest
from pyspark.sql import functions as F
from fieldbook.plans import panel


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture
def deliver(spark, sf_small, tmp_path):
    """Adds a third of the returns to the table, with some lines that were there before."""
    lines = spark.read.parquet(os.path.join(sf_small, "crop_returns.parquet"))
    path = str(tmp_path / "crop_returns.parquet")

    def add(part):
        own = (F.crc32("source_file") % 3 == part) | ((F.col("line_no") % 20 == 0) & (F.crc32("source_file") % 3 < part))
        lines.where(own).coalesce(1).write.mode("append").parquet(path)
        return str(tmp_path)
    return add


def test_a_replaced_file_is_parsed_anew(spark, deliver):
    home = deliver(0)
    before = panel.clean_returns(spark, home).count()
    path = f"{home}/crop_returns.parquet"
    kept = spark.createDataFrame(spark.read.parquet(path).where("line_no % 2 = 0").toPandas(), spark.read.parquet(path).schema)
    kept.coalesce(1).write.mode("overwrite").parquet(path)
    assert 0 < panel.clean_returns(spark, home).count() < before
