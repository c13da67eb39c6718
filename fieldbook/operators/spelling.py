"""Spelling maps: every distinct raw text of a column mapped to its canonical value.

The distinct raw values are found with one aggregate (partial per task, so a
hot spelling costs nothing extra), then the column functions are applied to
that small result. The same functions run row by row inside ingestion, so a
map and the panel can never disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import text as T


def distinct_raw(*columns: DataFrame) -> DataFrame:
    """Distinct values (null once) of single-column frames, as column ``raw``."""
    frames = [df.select(F.col(df.columns[0]).cast("string").alias("raw")) for df in columns]
    return reduce(DataFrame.unionByName, frames).distinct()


def state_spelling_map(raw: DataFrame) -> DataFrame:
    r = F.col("raw")
    return raw.select(r, T.canonical_state(r).alias("canonical"), T.is_known_state(r).alias("is_known"))


def crop_spelling_map(raw: DataFrame) -> DataFrame:
    r = F.col("raw")
    canonical = T.canonical_crop(r)
    return raw.select(r, canonical.alias("canonical"), T.crop_group(canonical).alias("crop_group"))


def unit_spelling_map(raw: DataFrame) -> DataFrame:
    r = F.col("raw")
    unit = T.canonical_unit(r)
    return raw.select(r, unit.alias("canonical"), T.quintal_factor(unit).alias("quintal_factor"))


def season_spelling_map(raw: DataFrame) -> DataFrame:
    parsed = T.parse_season(F.col("raw"))
    return raw.select("raw", parsed["season_name"].alias("season_name"),
                      parsed["season_duration"].alias("season_duration"))


def zone_spelling_map(raw: DataFrame) -> DataFrame:
    return T.with_zone(raw.select("raw"), "raw", "canonical", "zone_scope", "zone_name")


def variety_class_map(raw: DataFrame) -> DataFrame:
    return raw.select("raw", T.classify_variety(F.col("raw")).alias("variety_class"))


def year_parse_map(raw: DataFrame) -> DataFrame:
    return raw.select("raw", T.parse_year(F.col("raw")).alias("year"))


def amount_text_parse(raw: DataFrame) -> DataFrame:
    r = F.col("raw")
    return raw.select(r, T.parse_amount(r).alias("value"), T.amount_is_failure(r).alias("is_failure"))
