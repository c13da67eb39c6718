"""Forecast economics: current forecasts, prices, profit, break-even, risk and sweeps.

All are column expressions over a forecast table keyed by request. Prices
come from a literal catalogue map; grids of price shifts or areas are
exploded from a literal array, so no join against a separate table is needed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import refdata as R
from fieldbook.functions import text as T

EPS = 1e-9
FORECAST_COLUMNS = (
    "output_id", "model_version", "issued_at", "yield_point", "yield_lower", "yield_upper",
    "cost_point", "cost_lower", "cost_upper",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: a client retry repeats the whole row."""
    return requests.distinct()


def _current(outputs: DataFrame) -> DataFrame:
    """The best row per request of rows with ``output_ids``: latest issue, then model version, then output id."""
    first = ("issued_at", "model_version", "output_id")
    ranked = F.struct(*first, *[c for c in FORECAST_COLUMNS if c not in first])
    best = outputs.groupBy("request_id").agg(
        F.max(ranked).alias("_best"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("output_ids")))).alias("output_ids"))
    return best.select("request_id", *[F.col(f"_best.{c}").alias(c) for c in FORECAST_COLUMNS],
                       F.size("output_ids").cast("bigint").alias("n_versions"), "output_ids")


def latest_forecasts(outputs: DataFrame) -> DataFrame:
    """One current forecast per request; ``output_ids`` are all forecasts issued for it, ``n_versions`` their number."""
    return _current(outputs.withColumn("output_ids", F.array("output_id")))


def merge_forecasts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges issued forecasts into the current table; a batch merged twice, or in another order, changes nothing."""
    columns = ["request_id", *FORECAST_COLUMNS, "output_ids"]
    return _current(current.select(*columns).unionByName(
        batch.withColumn("output_ids", F.array("output_id")).select(*columns)))


def catalogue_price(crop: Column) -> Column:
    """Undiscounted catalogue price per quintal; an unlisted crop gets the catalogue median."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(R.INDICATIVE_PRICE_PER_QUINTAL.items())])
    return F.coalesce(F.element_at(table, crop), F.lit(R.catalogue_median_price()))


def vintage_price(base: Column, year: Column) -> Column:
    """Scale a modern price to a crop year: (0.45 + 0.55 t), t = (year - 2001) / 13 clipped to [0, 1]."""
    y = F.coalesce(year.cast("double"), F.lit(float(R.YEAR_MAX)))
    span = float(max(R.YEAR_MAX - R.YEAR_MIN, 1))
    t = F.least(F.greatest((y - R.YEAR_MIN) / span, F.lit(0.0)), F.lit(1.0))
    return base * (R.PRICE_VINTAGE_FLOOR + (1.0 - R.PRICE_VINTAGE_FLOOR) * t)


def indicative_prices(requests: DataFrame) -> DataFrame:
    req = distinct_requests(requests.select("request_id", "crop", "year"))
    crop = T.canonical_crop(F.col("crop"))
    return req.select(
        "request_id", crop.alias("crop"), F.col("year").cast("int"),
        catalogue_price(crop).alias("base_price"),
        vintage_price(catalogue_price(crop), F.col("year")).alias("price"),
    )


def scenarios(requests: DataFrame) -> DataFrame:
    """Raw requests -> canonical scenario rows, with the text rules of ingestion."""
    req = distinct_requests(requests)
    crop = T.canonical_crop(F.col("crop"))
    season = T.parse_season(F.col("season"))
    given = F.regexp_replace(F.col("season_duration"), r"^(?U)\s+|(?U)\s+$", "")
    staged = req.select(
        "request_id",
        T.canonical_state(F.col("state")).alias("state"),
        crop.alias("crop"),
        T.clean_variety(F.col("variety")).alias("variety"),
        F.col("recommended_zone").alias("_zone_raw"),
        season["season_name"].alias("season_name"),
        F.coalesce(given, season["season_duration"]).alias("season_duration"),
        F.lit("Quintals").alias("unit"),
        F.col("area_ha").cast("double").alias("quantity"),
        F.col("year").cast("int").alias("year"),
        T.crop_group(crop).alias("crop_group"),
        T.classify_variety(F.col("variety")).alias("variety_class"),
        *[c for c in ("price_override", "cost_override", "price_shift_pct") if c in requests.columns],
    )
    zoned = T.with_zone(staged, "_zone_raw", "recommended_zone", "zone_scope", "_zone_name")
    return zoned.select(
        "request_id", "state", "crop", "variety", "recommended_zone", "zone_scope", "season_name",
        "season_duration", "unit", "quantity", "year", "crop_group", "variety_class",
        *[c for c in ("price_override", "cost_override", "price_shift_pct") if c in requests.columns],
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (F.abs(den) >= EPS), num / den)


def breakeven_risk(total_cost: Column, price: Column, low: Column, high: Column) -> Column:
    """P(yield < cost / price) with yield uniform on [low, high], clipped to [0, 1]."""
    threshold = F.when(price > 0, total_cost / price)
    frac = (threshold - low) / (high - low)
    ok = low.isNotNull() & high.isNotNull() & threshold.isNotNull() & (high > low)
    return F.when(ok, F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0)))


def assess(forecasts: DataFrame, price: Column, total_cost: Column) -> DataFrame:
    """Add price, revenue, profit, margin, break-even, profit range, risk and tonnes."""
    staged = forecasts.withColumn("price_per_quintal", price).withColumn("total_cost", total_cost)
    p, c, y = F.col("price_per_quintal"), F.col("total_cost"), F.col("yield_point")
    revenue = y * p
    return staged.withColumn("revenue", revenue).select(
        "*",
        (F.col("revenue") - c).alias("profit"),
        F.when(F.col("revenue") > 0, (F.col("revenue") - c) / F.col("revenue") * 100.0).alias("margin_pct"),
        _safe_div(c, y).alias("break_even_price"),
        _safe_div(c, p).alias("break_even_yield"),
        (F.col("yield_lower") * p - c).alias("profit_low"),
        (F.col("yield_upper") * p - c).alias("profit_high"),
        F.when(p > 0, c / p).alias("loss_threshold_yield"),
        breakeven_risk(c, p, F.col("yield_lower"), F.col("yield_upper")).alias("breakeven_risk"),
        (y / R.QUINTALS_PER_TONNE).alias("tonnes"),
    )


def current_assessment_input(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Latest forecast of each request joined with its (distinct) request row and price."""
    req = distinct_requests(requests.select(
        "request_id", "crop", "year", "price_override", "cost_override", "price_shift_pct"))
    latest = latest_forecasts(outputs)
    return with_indicative_price(latest.join(req, "request_id", "inner"))


def with_indicative_price(forecasts: DataFrame) -> DataFrame:
    """Adds the price that :func:`assessment_price` starts from, by the request's crop and year."""
    crop = T.canonical_crop(F.col("crop"))
    return forecasts.withColumn("_indicative", vintage_price(catalogue_price(crop), F.col("year")))


def assessment_price(shift: Column | None = None, honour_override: bool = True) -> Column:
    shift_col = F.coalesce(F.col("price_shift_pct"), F.lit(0.0)) if shift is None else shift
    shifted = F.col("_indicative") * (1.0 + shift_col / 100.0)
    return F.coalesce(F.col("price_override"), shifted) if honour_override else shifted


def assessment_cost() -> Column:
    return F.coalesce(F.col("cost_override"), F.col("cost_point"))


ASSESS_COLUMNS = (
    "request_id", "price_per_quintal", "revenue", "total_cost", "profit", "margin_pct",
    "break_even_price", "break_even_yield", "profit_low", "profit_high", "breakeven_risk", "tonnes",
)


def assess_profitability(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    base = current_assessment_input(requests, outputs)
    return assess(base, assessment_price(), assessment_cost()).select(*ASSESS_COLUMNS)


def price_sensitivity(requests: DataFrame, outputs: DataFrame, shifts=(-20.0, -10.0, 0.0, 10.0, 20.0)) -> DataFrame:
    base = current_assessment_input(requests, outputs)
    grid = base.withColumn("shift_pct", F.explode(F.array(*[F.lit(float(s)) for s in shifts])))
    out = assess(grid, assessment_price(F.col("shift_pct"), honour_override=False), assessment_cost())
    return out.select("request_id", "shift_pct", "price_per_quintal", "revenue", "profit", "margin_pct")


def profit_waterfall(assessed: DataFrame) -> DataFrame:
    parts = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("Revenue").alias("component"), F.col("revenue").alias("amount")),
        F.struct(F.lit(2).alias("step"), F.lit("Cost").alias("component"), (-F.col("total_cost")).alias("amount")),
        F.struct(F.lit(3).alias("step"), F.lit("Profit").alias("component"), F.col("profit").alias("amount")),
    )
    return assessed.select("request_id", F.explode(parts).alias("w")).select("request_id", "w.*")


def reissued_changes(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """The current forecast of each request against the one that it replaced: yield, cost, and profit or loss."""
    columns = ("model_version", "yield_point", "cost_point")
    latest = latest_forecasts(outputs)
    replaced = latest_forecasts(outputs.join(latest.select("request_id", F.col("output_id").alias("_current")), "request_id")
                                .where("output_id != _current").drop("_current"))
    named = lambda df, side: df.select("request_id", *[F.col(c).alias(f"{side}_{c}") for c in columns])
    asked = distinct_requests(requests.select("request_id", "crop", "year", "price_override", "cost_override", "price_shift_pct"))
    both = with_indicative_price(named(replaced, "old").join(named(latest, "new"), "request_id").join(asked, "request_id"))
    profit = lambda side: F.col(f"{side}_yield_point") * assessment_price() - F.coalesce("cost_override", f"{side}_cost_point")
    change = lambda c: 100 * _safe_div(F.col(f"new_{c}") - F.col(f"old_{c}"), F.col(f"old_{c}"))
    gains = lambda side: F.coalesce(F.col(f"{side}_profit") > 0, F.lit(False))
    return both.select(
        "request_id", F.col("old_model_version").alias("old_version"), F.col("new_model_version").alias("new_version"),
        change("yield_point").alias("yield_change_pct"), change("cost_point").alias("cost_change_pct"),
        profit("old").alias("old_profit"), profit("new").alias("new_profit"),
    ).withColumn("outlook_changed", gains("old") != gains("new"))
