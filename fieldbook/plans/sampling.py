"""Split, fold and resample queries over the usable panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import splits
from fieldbook.plans import panel


def random_holdout_split(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    return splits.random_split(panel.usable_panel(spark, data_dir), seed).select("source_file", "line_no", "split")


def group_holdout_split(spark: SparkSession, data_dir: str, group: str = "state",
                        seed: int = splits.DEFAULT_SEED) -> DataFrame:
    out = splits.group_split(panel.usable_panel(spark, data_dir), group, seed)
    return out.select("source_file", "line_no", "group_value", "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.chronological_split(panel.usable_panel(spark, data_dir))
    return out.select("source_file", "line_no", F.col("year").cast("int"), "cutoff", "split")


def calibration_split(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    out = splits.calibration_split(splits.random_split(panel.usable_panel(spark, data_dir), seed), seed)
    return out.select("source_file", "line_no", "role")


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    return splits.kfold(panel.usable_panel(spark, data_dir), k, seed).select("source_file", "line_no", "fold")


def bootstrap_resample(spark: SparkSession, data_dir: str, member: int = 0,
                       seed: int = splits.DEFAULT_SEED) -> DataFrame:
    train = splits.random_split(panel.usable_panel(spark, data_dir), seed).where(F.col("split") == "train")
    return splits.bootstrap(train, member, seed).select("source_file", "line_no", "multiplicity")


def permutation_sample(spark: SparkSession, data_dir: str, feature: str = "state", cap: int = 1500,
                       seed: int = splits.DEFAULT_SEED, repeat: int = 0) -> DataFrame:
    test = splits.random_split(panel.usable_panel(spark, data_dir), seed).where(F.col("split") == "test")
    out = splits.permutation_sample(test, feature, cap, seed, repeat)
    return out.select("source_file", "line_no", F.lit(feature).alias("feature"), "permuted_value")
