"""Boosted trees that are trained together, on numbers made up for the tests."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.operators import forecasting, trees
from fieldbook.session import written


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Two sets of rows with other labels; the second column is a category. The last fifth of the rows isn't learned from."""
    rng = np.random.default_rng(7)
    n = 4000
    x = np.stack([rng.uniform(0, 2, n), rng.integers(0, 5, n), rng.normal(size=n)], 1)
    y = np.sin(3 * x[:, 0]) + (x[:, 1] == 3) * x[:, 0] + 0.05 * rng.normal(size=n)
    rows = [(i % 2, x[i].tolist(), float(y[i] * (1 + i % 2)), [float(i < 3200), float(i < 3200) * (i % 3)]) for i in range(n)]
    path = str(tmp_path_factory.mktemp("rows") / "rows")
    spark.createDataFrame(rows, "set int, x array<double>, y double, weights array<double>").repartition(5).write.parquet(path)
    return spark.read.parquet(path), x, y


@pytest.fixture(scope="module")
def models(made_up):
    return trees.fit_together(made_up[0], {1}, trees=10, depth=4)


def test_every_model_predicts_unseen_rows(models, made_up):
    _, x, y = made_up
    for own, factor in ((0, 1), (1, 2)):
        at = np.arange(3200 + own, 4000, 2)
        for model in models[own]:
            assert np.mean((model.predict(x[at]) - factor * y[at]) ** 2) < 0.05 * np.var(factor * y[at])
            assert model.gain.sum() > 0 and not model.gain[model.column == 2].sum() > 0.1 * model.gain.sum()
    assert models[0][0].cover[0][0] == 1600 == models[0][0].cover[0][-16:].sum()


def test_scores_in_spark_and_stored_models(spark, models, made_up):
    again = trees.from_table(trees.to_table(spark, models[1]))
    rows = trees.score(made_up[0].where("set = 1").limit(50), {0: again}, F.col("x")).collect()
    for i, model in enumerate(models[1]):
        assert [r.predictions[i] for r in rows] == pytest.approx(model.predict(np.array([r.x for r in rows])))


def test_contributions_are_shapley_values(models, made_up):
    """Against the mean over all orders in which features, and each category on its own, become known."""
    model, x = models[0][0], made_up[1][:6]
    added, expected = model.explain(x)
    assert expected + added.sum(1) == pytest.approx(model.predict(x))
    players = sorted({(c, h) for c, h, low in zip(model.column.ravel(), model.high.ravel(), model.low.ravel()) if low < np.inf})

    def value(row, known, tree, node=0):
        column, low, high, leaf, cover = (part[tree] for part in (model.column, model.low, model.high, model.leaf, model.cover))
        if node >= len(column):
            return leaf[node - len(column)]
        if np.isinf(low[node]):
            return value(row, known, tree, 2 * node + 1)
        if (column[node], high[node]) in known:
            return value(row, known, tree, 2 * node + 1 + (low[node] < row[column[node]] <= high[node]))
        return sum(cover[child] / cover[node] * value(row, known, tree, child) for child in (2 * node + 1, 2 * node + 2))

    for row, own in zip(x, added, strict=True):
        total = np.zeros(3)
        for player in players:
            others = [p for p in players if p != player]
            for size in range(len(others) + 1):
                weight = 1 / (len(players) * math.comb(len(others), size))
                for known in itertools.combinations(others, size):
                    total[player[0]] += weight * sum(value(row, {*known, player}, t) - value(row, set(known), t) for t in range(10))
        assert own == pytest.approx(total)


def test_rows_are_stored_in_blocks(made_up, monkeypatch):
    """Every pass reads what is stored, so it shouldn't unpack rows one by one, nor read those that a model leaves out."""
    stored = []
    monkeypatch.setattr(trees, "written", lambda df, name: stored.append(written(df, name)) or stored[-1])
    trees.fit_together(made_up[0], {1}, trees=1, depth=1)
    blocks = stored[0].select("set", "member", F.length("errors").alias("bytes")).collect()
    assert len(blocks) <= 5 * 4
    assert sum(b.bytes for b in blocks if b.member == 0) == 8 * 3200
    assert sum(b.bytes for b in blocks if b.member == 1) == 8 * sum(i % 3 > 0 for i in range(3200))


def test_passes_find_their_blocks_in_memory(spark, made_up, monkeypatch):
    """Stored blocks are read once, not for each level of each tree, and leave the memory when the models are done."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(trees, "written", lambda df, name: written(df, name).mapInArrow(counted, df.schema))
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    trees.fit_together(made_up[0], {1}, trees=2, depth=3)
    assert 0 < read.value <= 5 * 4
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_bins_hold_the_shares_of_rows_that_they_should(spark):
    """Also where the rows are more than the values that stand for them."""
    n = 600_000
    rows = spark.range(n, numPartitions=2).select(F.lit(0).alias("set"), F.array(F.pmod(F.col("id") * 7919, F.lit(n)).cast("double")).alias("x"))
    expected = [n * (1 - math.cos(math.pi * i / trees.BINS)) / 2 for i in range(1, trees.BINS)]
    assert trees.bin_edges(rows, 1, set())[0][0] == pytest.approx(expected, abs=n / 5000)


def test_rows_stay_where_they_are_when_target_means_are_added(spark):
    fit = spark.range(200_000).select(*[F.concat(F.lit(c), F.col("id") % 50).alias(c) for c in forecasting.ENCODED],
                                      (F.col("id") % 5).cast("int").alias("fold"), (F.col("id") % 7).cast("double").alias("cost"))
    plan = forecasting.crossfit(fit, "cost", 0.0)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == len(forecasting.ENCODED) and "SortMergeJoin" not in plan


def test_targets_share_what_their_rows_have_in_common(spark, monkeypatch):
    """Rows are prepared and summed up once, however many targets and text columns there are."""
    texts, done = (*forecasting.ENCODED, *forecasting.LEVELS), []
    fit = spark.range(300).select("id", *[F.concat(F.lit(c), F.col("id") % 7).alias(c) for c in texts],
                                  *[F.col("id").cast("double").alias(c) for c in forecasting.NUMBERS], (F.col("id") % 5).cast("int").alias("fold"),
                                  (F.col("id") % 7).cast("double").alias("production_quintals"), (F.col("id") * 2.0).alias("cost"))
    prepare = forecasting.prepare
    monkeypatch.setattr(forecasting, "prepare", lambda rows: done.append("prepared") or prepare(rows))
    monkeypatch.setattr(forecasting, "written", lambda df, name: done.append(name) or written(df, name))
    monkeypatch.setattr(trees, "fit_together", lambda rows, categories: {})
    learned = forecasting.learn([(fit, "yield"), (fit, "cost")])
    assert done.count("prepared") == done.count("target-sums") == 1
    assert [own.mean for own in learned] == [pytest.approx(sum(i % 7 for i in range(300)) / 300), 299]
    found = {r.value: r.encoding for r in learned[0].means["crop"].collect()}
    assert found == {f"crop{i}": pytest.approx(i) for i in range(7)}


def test_rows_without_a_pattern(spark):
    schema = "set int, x array<double>, y double, weights array<double>"
    same = spark.createDataFrame([(0, [1.0], 5.0, [1.0])] * 20, schema)
    assert trees.fit_together(same, set(), trees=3, depth=2)[0][0].predict(np.array([[1.0], [9.0]])) == pytest.approx([5.0, 5.0])
    assert trees.fit_together(same.limit(0), set()) == {}


def test_errors_reach_further_where_they_are_larger(spark):
    """Rows of category 1 have ten times the errors of the others."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        x = [0.0] * len(forecasting.INPUTS)
        x[len(forecasting.ENCODED)] = float(i % 2)
        rows.append((x, float(rng.normal() * (10 if i % 2 else 1))))
    spread = forecasting.error_spreads([spark.createDataFrame(rows, "x array<double>, e double")], members=3, depth=2)[0]
    for category, scale in ((0, 1), (1, 10)):
        x = np.array([r[0] for r in rows if r[0][len(forecasting.ENCODED)] == category][:1])
        low, high = (np.mean([line[tree.leaves(x)[0, 0]] for line, tree in zip(side, spread.trees)]) for side in (spread.low, spread.high))
        assert [low, high] == pytest.approx([-1.28 * scale, 1.28 * scale], rel=0.15)
