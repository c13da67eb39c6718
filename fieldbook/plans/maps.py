"""Basemap queries: state names, dissolved states, coverage and map values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import geo, rollups
from fieldbook.plans import panel
from fieldbook.sources import tables


def _harmonised(spark, data_dir):
    return geo.harmonise(tables.map_features(spark, data_dir))


def geo_state_harmonise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _harmonised(spark, data_dir).drop("geometry")


def geo_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.state_names(_harmonised(spark, data_dir))


def dissolve_to_states(spark: SparkSession, data_dir: str, digits: int = 3) -> DataFrame:
    return geo.dissolve(_harmonised(spark, data_dir), digits)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.coverage(panel.clean_returns(spark, data_dir), geo.state_names(_harmonised(spark, data_dir)))


def choropleth_state_values(spark: SparkSession, data_dir: str, metric: str = "production_quintals") -> DataFrame:
    rolled = rollups.by_dimension(panel.usable_panel(spark, data_dir), "state", None)
    return geo.choropleth(geo.dissolve(_harmonised(spark, data_dir)), rolled, metric)
