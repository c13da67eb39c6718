"""Overview refresh job: every overview table computed from one prepared panel and written out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import geo, rollups
from fieldbook.plans import panel
from fieldbook.session import publish_folder, table_home
from fieldbook.sources import tables


def overview_home(spark: SparkSession, data_dir: str) -> str:
    """Where dashboards find the overview tables: in the newest version below this folder."""
    return table_home(spark, "overview", data_dir)


def dashboard_overview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes headline figures, yearly totals, crop mix, season mix, state roll-up and map values.

    All tables read the same stored usable panel and appear together, as a new version
    of the overview. Returns each table's number of rows.
    """
    usable = panel.usable_panel(spark, data_dir)
    state_rollup = rollups.by_dimension(usable, "state", None)
    dissolved = geo.dissolve(geo.harmonise(tables.map_features(spark, data_dir)))
    outputs = {
        "headline_kpis": rollups.headline_kpis(usable),
        "production_by_year": rollups.production_by_year(usable),
        "crop_mix": rollups.crop_mix(usable),
        "season_distribution": rollups.season_distribution(usable),
        "state_rollup": state_rollup,
        "map_values": geo.choropleth(dissolved, state_rollup),
    }

    def fill(folder: str) -> None:
        for name, df in outputs.items():
            df.write.parquet(f"{folder}/{name}")

    done = publish_folder(spark, overview_home(spark, data_dir), fill)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{done}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in outputs])
