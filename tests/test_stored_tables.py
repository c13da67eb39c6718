"""Stored panels, replaced tables, restartable ingestion and the rules around them."""

import os
import random
import shutil
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import economics, evaluation, quantiles, splits
from fieldbook.plans import dashboard, overview
from fieldbook.session import newest, publish, published, scratch_path


def test_half_weight_ties_take_the_lower_value(spark):
    """Fractional weights that split exactly in half, added in many orders."""
    rng, rows, expected = random.Random(5), [], {}
    for g in range(300):
        weights = [rng.choice([0.1, 0.2, 0.3, 0.7, 1 / 3]) for _ in range(rng.randrange(1, 6))]
        own = [(float(i), w) for i, w in enumerate(weights)] + [(100.0 + i, w) for i, w in enumerate(rng.sample(weights, len(weights)))]
        rows += [(g, x, w) for x, w in own]
        half, total = sum(Fraction(w) for w in weights), Fraction(0)
        for x, w in own:
            total += Fraction(w)
            if total >= half:
                expected[g] = x
                break
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, x double, w double").repartition(7)
    got = {r.g: r.m for r in quantiles.weighted_lower_median(df, ["g"], "x", "w", "m").collect()}
    assert got == expected


def test_new_files_lead_to_a_new_panel(spark, sf_small, tmp_path):
    folder = tmp_path / "crop_returns.parquet"
    folder.mkdir()
    shutil.copy(os.path.join(sf_small, "crop_returns.parquet"), folder / "a.parquet")
    before = overview.headline_kpis(spark, str(tmp_path)).first()
    more = spark.read.parquet(str(folder)).withColumn("source_file", F.concat(F.lit("new-"), "source_file"))
    more.coalesce(1).write.mode("append").parquet(str(folder))
    after = overview.headline_kpis(spark, str(tmp_path)).first()
    name = "observations" if "observations" in before else next(c for c in before.asDict() if "row" in c or "obs" in c or c.startswith("n_"))
    assert after[name] == 2 * before[name]


def test_published_table_survives_a_failed_write(spark):
    path = scratch_path(spark, "published-test")
    publish(spark.range(3), path)
    broken = spark.range(4).withColumn("x", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        publish(broken, path)
    assert published(spark, path).count() == 3
    assert publish(published(spark, path).limit(1), path).count() == 1


def test_overview_tables_have_a_lasting_place(spark, sf_small):
    counts = {r.table_name: r.n_rows for r in dashboard.dashboard_overview_refresh(spark, sf_small).collect()}
    home = newest(spark, dashboard.overview_home(spark, sf_small))
    assert len(counts) == 6 and counts == {name: spark.read.parquet(f"{home}/{name}").count() for name in counts}
    dashboard.dashboard_overview_refresh(spark, sf_small)
    assert newest(spark, dashboard.overview_home(spark, sf_small)) != home


def test_merging_forecasts_twice_changes_nothing(spark, sf_small):
    issued = spark.read.parquet(os.path.join(sf_small, "forecast_outputs.parquet"))
    whole = sorted(economics.latest_forecasts(issued).collect())
    part = issued.where("output_id % 2 = 0")
    merged = economics.merge_forecasts(economics.latest_forecasts(part), issued)
    assert sorted(merged.collect()) == whole
    assert sorted(economics.merge_forecasts(merged, part).collect()) == whole


def test_group_labels_do_not_depend_on_other_groups(spark):
    groups = spark.range(400).select(F.concat(F.lit("zone "), "id").alias("state"))
    label = lambda df: {r.group_value: r.split for r in splits.group_split(df).collect()}
    every, some = label(groups), defaultdict(set)
    assert label(groups.limit(150)).items() <= every.items()
    for group, split in every.items():
        some[split].add(group)
    assert 0.15 <= len(some["test"]) / 400 <= 0.25


def test_targets_without_calibration_rows(spark, sf_small):
    predictions = spark.read.parquet(os.path.join(sf_small, "holdout_predictions.parquet")).where("target = 'yield' or split = 'test'")
    factors = {r.target: (r.factor, r.n) for r in evaluation.calibrate_interval_factor(spark, predictions).collect()}
    assert factors["cost"] == (1.0, 0) and factors["yield"][1] > 0
    assert all(r.predicted is None for r in evaluation.group_mean_baselines(predictions).where("target = 'cost'").limit(5).collect())
