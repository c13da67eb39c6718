"""Roll-ups, correlations, outlier flags and rankings against the same figures in pandas."""

import numpy as np
import pandas as pd
import pytest

from fieldbook.operators import quality, rollups

SUMS = {"production_quintals": "production_quintals", "area_ha": "quantity", "cost_inr": "cost"}


@pytest.fixture(scope="module")
def rows():
    """A panel made up for the tests, with ties, a null season and an uneven spread of groups."""
    rng = np.random.default_rng(11)
    n = 400
    df = pd.DataFrame({
        "source_file": "f", "line_no": range(n), "year": rng.integers(2001, 2009, n),
        "state": rng.choice(["Assam", "Bihar", "Goa", "Kerala"], n, p=[0.6, 0.2, 0.17, 0.03]), "crop": rng.choice(["Jute", "Rice", "Wheat"], n),
        "recommended_zone": rng.choice(["A", "B", "C"], n), "season_name": rng.choice(["Kharif", "Rabi", None], n),
        "quantity": rng.integers(1, 9, n) * 0.5, "production_quintals": rng.integers(0, 60, n) * 1.0, "cost": rng.integers(1, 40, n) * 100.0})
    df["production_efficiency"], df["cost_per_unit"] = df.production_quintals / df.quantity, df.cost / df.quantity
    return df


@pytest.fixture(scope="module")
def panel(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("panel") / "panel")
    spark.createDataFrame(rows.astype(object).where(rows.notna(), None), (
        "source_file string, line_no long, year int, state string, crop string, recommended_zone string, season_name string, quantity double, "
        "production_quintals double, cost double, production_efficiency double, cost_per_unit double")).repartition(6).write.parquet(path)
    return spark.read.parquet(path)


def same(got, expected, keys):
    """Whether a result has the expected rows, whatever their order, in the columns that are expected."""
    found = got.toPandas()[list(expected.columns)].sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(found, expected.sort_values(keys).reset_index(drop=True), check_dtype=False)


def test_headline_figures(panel, rows):
    got = rollups.headline_kpis(panel).first()
    assert (got.observations, got.states, got.crops, got.zones, got.year_min, got.year_max) == (400, 4, 3, 3, 2001, 2008)
    assert [got.total_production_quintals, got.total_production_tonnes, got.total_area_ha, got.total_cost_inr, got.total_cost_per_ha] == pytest.approx(
        [rows.production_quintals.sum(), rows.production_quintals.sum() / 20, rows.quantity.sum(), rows.cost.sum(), rows.cost.sum() / rows.quantity.sum()])
    assert [got.mean_efficiency_q_per_ha, got.median_efficiency_q_per_ha, got.median_cost_per_ha] == pytest.approx(
        [rows.production_efficiency.mean(), rows.production_efficiency.median(), rows.cost_per_unit.median()])
    assert rollups.headline_kpis(panel.limit(0)).count() == 0


def test_totals_by_dimension(panel, rows):
    groups = rows.groupby("season_name", dropna=False)
    expected = groups.agg(**{k: (c, "sum") for k, c in SUMS.items()}, observations=("line_no", "size"), median_efficiency=("production_efficiency", "median"),
                          mean_cost_per_ha=("cost_per_unit", "mean")).reset_index(names="dimension_value")
    expected["dimension_value"] = expected.dimension_value.astype(object).where(expected.dimension_value.notna(), None)
    expected["cost_per_ha"] = expected.cost_inr / expected.area_ha
    same(rollups.by_dimension(panel, "season_name"), expected, ["observations"])
    best = rows.groupby("state").production_quintals.sum().nlargest(2)
    assert [r.dimension_value for r in rollups.by_dimension(panel, "state", 2).collect()] == list(best.index)
    assert [r.state for r in rollups.top_states_by(panel, "production_quintals", 2).collect()] == list(best.index)


def test_shares_add_up(panel, rows):
    expected = rows.groupby("crop").agg(**{k: (c, "sum") for k, c in SUMS.items()}).reset_index()
    for share, total in (("production_share_pct", "production_quintals"), ("area_share_pct", "area_ha"), ("cost_share_pct", "cost_inr")):
        expected[share] = 100 * expected[total] / expected[total].sum()
    same(rollups.crop_mix(panel), expected, ["crop"])
    seasons = {r.season_name: r.share_pct for r in rollups.season_distribution(panel).collect()}
    assert seasons == pytest.approx({k: v / 4 for k, v in {"Kharif": (rows.season_name == "Kharif").sum(), "Rabi": (rows.season_name == "Rabi").sum(),
                                                          None: rows.season_name.isna().sum()}.items()})


def test_yearly_figures(panel, rows):
    years = rows.groupby("year").agg(production_quintals=("production_quintals", "sum"), area_ha=("quantity", "sum")).reset_index()
    same(rollups.production_by_year(panel), years, ["year"])
    groups = rows.groupby(["crop", "year"]).production_efficiency
    band = groups.quantile([0.25, 0.5, 0.75]).unstack().set_axis(["q25", "median", "q75"], axis=1).join(groups.size().rename("n")).reset_index(names=["group_value", "year"])
    same(rollups.yearly_efficiency_band(panel), band, ["group_value", "year"])


@pytest.mark.parametrize("value, column, statistic", [("median_efficiency", "production_efficiency", "median"), ("mean_cost", "cost_per_unit", "mean")])
def test_state_crop_matrix(panel, rows, value, column, statistic):
    same(rollups.state_crop_matrix(panel, value), rows.groupby(["state", "crop"])[column].agg(statistic).reset_index(name="value"), ["state", "crop"])


def test_quadrants(panel, rows):
    medians = rows.groupby("state")[["production_efficiency", "cost_per_unit"]].median()
    high, dear = medians.production_efficiency >= medians.production_efficiency.median(), medians.cost_per_unit > medians.cost_per_unit.median()
    expected = {s: f"{'High' if high[s] else 'Low'} yield / {'high' if dear[s] else 'low'} cost" for s in medians.index}
    assert {r.name: r.quadrant for r in rollups.efficiency_vs_cost(panel).select("name", "quadrant").collect()} == expected


def test_distribution_summary(panel, rows):
    x = rows.production_efficiency
    expected = {"mean": x.mean(), "std": x.std(), "skew": x.skew(), **{f"p{p}": x.quantile(p / 100) for p in (1, 5, 25, 50, 75, 95, 99)}}
    assert {r.statistic: r.value for r in rollups.distribution_summary(panel).collect()} == pytest.approx(expected)


@pytest.mark.parametrize("missing", [False, True])
def test_rank_correlations(spark, panel, rows, missing):
    """With missing values, every pair is ranked on its own complete rows."""
    columns = ["quantity", "production_quintals", "cost", "year"]
    if missing:
        rows = rows.assign(cost=rows.cost.where(rows.line_no % 3 > 0), quantity=rows.quantity.where(rows.line_no % 5 > 0))
        panel = panel.selectExpr("source_file", "line_no", "production_quintals", "year", "case when line_no % 3 > 0 then cost end cost",
                                 "case when line_no % 5 > 0 then quantity end quantity")
    got = {(r.col_a, r.col_b): r.rho for r in rollups.spearman_matrix(panel, columns).collect()}
    expected = rows[columns].corr("spearman")
    assert len(got) == 16 and got == pytest.approx({(a, b): expected.loc[a, b] for a in columns for b in columns}, abs=6e-5)


def test_outlier_flags(spark, rows):
    """One entry is 100 times too large, and all costs of one crop are equal."""
    rows = rows.assign(production_efficiency=rows.production_efficiency.where(rows.line_no != 7, 5000.0),
                       cost_per_unit=rows.cost_per_unit.where(rows.crop != "Jute", 3.0))
    got = quality.outlier_flags(spark.createDataFrame(rows[["line_no", "crop", "production_efficiency", "cost_per_unit"]])).toPandas().set_index("line_no").sort_index()
    groups, flags = rows.groupby("crop"), False
    for column, name in (("production_efficiency", "z_efficiency"), ("cost_per_unit", "z_cost")):
        away = (rows[column] - groups[column].transform("median")).abs()
        mad = away.groupby(rows.crop).transform("median")
        z = (away / (mad / 0.6745)).where(mad > 0, 0.0)
        assert got[name].tolist() == pytest.approx(z.tolist())
        flags = flags | (z > 12)
    ratio = rows.production_efficiency / groups.production_efficiency.transform("median")
    assert got.is_outlier.tolist() == (flags | (ratio > 25) | (ratio < 1 / 25)).tolist() and got.is_outlier[7] and not got.is_outlier.all()
