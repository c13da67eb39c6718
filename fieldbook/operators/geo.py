"""Basemap operators: state names on district features, dissolve to states, coverage.

Features are rows with a properties map and GeoJSON geometry text. Geometry
is parsed with ``from_json`` into nested arrays; rounding and regrouping use
higher-order array functions, so nothing leaves the JVM. The basemap is a
fixed-size table (hundreds of features); grouping one state's polygons into
one row is bounded by the map, not by the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import text as T

NAME_KEYS = ("st_nm", "ST_NM", "state_name", "STATE_NAME", "NAME_1", "name_1", "shape_lname", "NAME", "name")
POLYGON = "struct<coordinates:array<array<array<double>>>>"
MULTIPOLYGON = "struct<coordinates:array<array<array<array<double>>>>>"


def raw_state_name(props):
    """First non-empty value among the known state-name property keys."""
    candidates = [F.when(F.length(F.trim(F.element_at(props, k))) > 0, F.element_at(props, k)) for k in NAME_KEYS]
    return F.coalesce(*candidates)


def harmonise(features: DataFrame) -> DataFrame:
    """feature_id, raw_name, canonical_name (known states only) and unmatched counts per raw name."""
    named = features.select("feature_id", "properties", "geometry",
                            raw_state_name(F.col("properties")).alias("raw_name"))
    named = named.withColumn(
        "canonical_name",
        F.when(T.is_known_state(F.col("raw_name")), T.canonical_state(F.col("raw_name"))))
    misses = named.groupBy("raw_name").agg(
        F.count_if(F.col("canonical_name").isNull()).cast("bigint").alias("_misses"))
    joined = named.join(misses, named["raw_name"].eqNullSafe(misses["raw_name"]), "left").drop(misses["raw_name"])
    return joined.select(
        "feature_id", "raw_name", "canonical_name",
        F.when(F.col("canonical_name").isNull(), F.col("_misses")).otherwise(F.lit(0)).cast("bigint")
        .alias("n_unmatched_same_raw"), "geometry")


def state_names(harmonised: DataFrame) -> DataFrame:
    return harmonised.where(F.col("canonical_name").isNotNull()).groupBy("canonical_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_features")).orderBy("canonical_name")


def polygons_of(geometry_text) -> "F.Column":
    """Geometry text -> array of polygons (a Polygon counts as one polygon); null for other types."""
    kind = F.get_json_object(geometry_text, "$.type")
    poly = F.from_json(geometry_text, POLYGON)["coordinates"]
    multi = F.from_json(geometry_text, MULTIPOLYGON)["coordinates"]
    return F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)


def round_polygons(polys, digits: int = 3):
    return F.transform(polys, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda pt: F.transform(pt, lambda c: F.bround(c, digits)))))


def dissolve(harmonised: DataFrame, digits: int = 3) -> DataFrame:
    """One row per state: all polygons of its features (feature order, then position), rounded."""
    feats = harmonised.where(F.col("canonical_name").isNotNull()).select(
        "canonical_name", "feature_id", round_polygons(polygons_of(F.col("geometry")), digits).alias("_p")
    ).where(F.col("_p").isNotNull())
    grouped = feats.groupBy("canonical_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_features"),
        F.sort_array(F.collect_list(F.struct("feature_id", "_p"))).alias("_parts"))
    polygons = F.flatten(F.transform(F.col("_parts"), lambda s: s["_p"]))
    return grouped.select("canonical_name", "n_features", F.size(polygons).cast("bigint").alias("n_polygons"),
                          polygons.alias("polygons")).orderBy("canonical_name")


def coverage(panel_states: DataFrame, map_names: DataFrame) -> DataFrame:
    """Matched and unmatched panel states against the map's canonical names."""
    d = panel_states.select(F.trim(F.col("state")).alias("s")).where(F.col("s").isNotNull()).distinct()
    m = map_names.select(F.col("canonical_name").alias("m")).distinct()
    tagged = d.join(m, d["s"] == m["m"], "left").select("s", F.col("m").isNotNull().alias("_hit"))
    stats = tagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_data_states"),
        F.count_if("_hit").cast("bigint").alias("n_matched"),
        F.sort_array(F.collect_list(F.when(F.col("_hit"), F.col("s")))).alias("matched"),
        F.sort_array(F.collect_list(F.when(~F.col("_hit"), F.col("s")))).alias("unmatched"))
    n_map = m.agg(F.count(F.lit(1)).cast("bigint").alias("n_map_states"))
    return stats.crossJoin(n_map).select(
        "n_data_states", "n_map_states", "n_matched",
        (F.col("n_data_states") - F.col("n_matched")).alias("n_unmatched"), "matched", "unmatched",
        F.when(F.col("n_data_states") > 0, F.col("n_matched") * 100.0 / F.col("n_data_states"))
        .otherwise(F.lit(0.0)).alias("coverage_pct"))


CHOROPLETH_METRICS = ("production_quintals", "area_ha", "cost_inr", "observations", "mean_efficiency",
                      "median_efficiency")


def choropleth(dissolved: DataFrame, state_rollup: DataFrame, metric: str = "production_quintals") -> DataFrame:
    if metric not in CHOROPLETH_METRICS:
        raise KeyError(f"unknown map metric: {metric}")
    values = state_rollup.select(F.col("dimension_value").alias("_s"), F.col(metric).cast("double").alias("value"))
    return dissolved.select("canonical_name").join(values, F.col("canonical_name") == F.col("_s"), "left") \
        .select("canonical_name", "value").orderBy("canonical_name")
