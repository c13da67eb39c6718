"""Ingestion: delivered return lines to the canonical clean panel, with audit.

The raw lines are projected to their canonical columns (headers resolved
through the synonym table), de-duplicated on the line key, parsed with the
column functions of ``fieldbook.functions.text`` and annotated with the named
validity checks. Everything downstream (clean panel, quarantine, drop reasons,
quality report) is a projection or a one-pass aggregate of that annotated
frame, so a job can write it once and derive all outputs from the written
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import refdata as R
from fieldbook.functions import text as T
from fieldbook.session import scratch_path, written

PANEL_COLUMNS = (
    "source_file", "line_no", "year", "state", "recommended_zone", "crop", "variety",
    "season", "unit", "quantity", "production", "cost", "production_quintals",
    "quantity_tons", "production_tons", "season_name", "season_duration", "zone_scope",
    "zone_name", "crop_group", "variety_class", "cost_per_unit", "production_efficiency",
)

DROP_REASONS = (
    "missing_quantity", "missing_production", "nonpositive_quantity",
    "negative_production", "missing_cost", "negative_cost", "missing_state",
    "missing_crop", "nonfinite_ratio",
)

RAW_TEXT = {c: f"raw_{c}" for c in R.CANONICAL_COLUMNS}

#: Spellings of a column, and keys of repeated lines, that are sent to every executor; some 100 MB.
SENT_SPELLINGS, SENT_KEYS = 500_000, 3_000_000
#: Up to so many lines are dealt out anew, which is cheap and keeps all cores busy if they come in few files.
DEALT_LINES = 10_000_000


class MissingColumnsError(ValueError):
    """A source lacks a required canonical column."""


# ---------------------------------------------------------------- headers
def resolve_headers(columns) -> tuple[dict, list]:
    """Map headers to canonical columns: (canonical -> header, unmapped headers).

    The first header reaching a canonical name wins; later synonyms of the same
    column and unknown headers are reported as unmapped.
    """
    resolved, unmapped = {}, []
    for header in columns:
        canonical = R.COLUMN_SYNONYMS.get(T.header_key(header))
        if canonical is not None and canonical not in resolved:
            resolved[canonical] = header
        else:
            unmapped.append(header)
    return resolved, unmapped


def header_resolution(spark: SparkSession, tables: dict) -> DataFrame:
    """One row per (table_name, header) with its key, canonical column and missing required columns."""
    rows = []
    for table_name, columns in tables.items():
        resolved, _ = resolve_headers(columns)
        winners = {h: c for c, h in resolved.items()}
        missing = [c for c in R.REQUIRED_COLUMNS if c not in resolved]
        for header in columns:
            rows.append((table_name, header, T.header_key(header), winners.get(header), missing))
    schema = (
        "table_name string, header string, header_key string, canonical string, "
        "required_missing array<string>"
    )
    return spark.createDataFrame(rows, schema)


def to_canonical(df: DataFrame, key_columns=("source_file", "line_no"),
                 key_aliases=None) -> DataFrame:
    """Project a delivered table to raw canonical text columns plus its line key.

    Missing optional columns become null text; a missing required column raises.
    ``key_aliases`` renames the source's own key columns to source_file/line_no.
    """
    key_aliases = key_aliases or {}
    data_cols = [c for c in df.columns if c not in key_columns and c not in key_aliases]
    resolved, _ = resolve_headers(data_cols)
    missing = [c for c in R.REQUIRED_COLUMNS if c not in resolved]
    if missing:
        raise MissingColumnsError(f"required column(s) not found: {', '.join(missing)}")
    keys = [F.col(k) for k in key_columns if k in df.columns]
    keys += [F.col(src).alias(dst) for src, dst in key_aliases.items()]
    texts = [
        (F.col(f"`{resolved[c]}`").cast("string") if c in resolved else F.lit(None).cast("string"))
        .alias(RAW_TEXT[c])
        for c in R.CANONICAL_COLUMNS
    ]
    return df.select(*keys, *texts)


# ---------------------------------------------------------------- annotate
def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# Text rules: cell column -> canonical columns. Each is a DataFrame transform that
# runs once per distinct spelling.
def _state_rule(df, src):
    return df.select("*", T.canonical_state(F.col(src)).alias("state"))


def _crop_rule(df, src):
    staged = df.select("*", T.canonical_crop(F.col(src)).alias("crop"))
    return staged.select("*", T.crop_group(F.col("crop")).alias("crop_group"))


def _unit_rule(df, src):
    staged = df.select("*", T.canonical_unit(F.col(src)).alias("unit"))
    return staged.select("*", T.quintal_factor(F.col("unit")).alias("_factor"))


def _season_rule(df, src):
    staged = df.select("*", T.season_key(F.col(src)).alias("_season_key"))
    parsed = T.parse_season(F.col(src), F.col("_season_key"))
    return staged.select(
        "*",
        F.coalesce(T.collapse_ws(F.col(src)), F.lit("Unknown")).alias("season"),
        parsed["season_name"].alias("season_name"),
        parsed["season_duration"].alias("season_duration"),
    ).drop("_season_key")


def _variety_rule(df, src):
    return df.select("*", T.clean_variety(F.col(src)).alias("variety"),
                     T.classify_variety(F.col(src)).alias("variety_class"))


def _zone_rule(df, src):
    return T.with_zone(df, src, "recommended_zone", "zone_scope", "zone_name")


def _year_rule(df, src):
    return df.select("*", T.parse_year(F.col(src)).alias("year"))


TEXT_RULES = {
    "state": (_state_rule, ("state",)),
    "crop": (_crop_rule, ("crop", "crop_group")),
    "unit": (_unit_rule, ("unit", "_factor")),
    "season": (_season_rule, ("season", "season_name", "season_duration")),
    "variety": (_variety_rule, ("variety", "variety_class")),
    "recommended_zone": (_zone_rule, ("recommended_zone", "zone_scope", "zone_name")),
    "year": (_year_rule, ("year",)),
}


def _spellings(lines: DataFrame) -> DataFrame:
    """Every distinct text (null included) that a text rule has to read, as a table of ``cell``, in a folder for each ``column_name``.

    They are dealt to as many tasks as there are cores, as the rules are costly.
    """
    spark = lines.sparkSession
    cells = [F.struct(F.lit(name).alias("column_name"), T.null_cells(F.col(RAW_TEXT[name])).alias("cell")) for name in TEXT_RULES]
    path = scratch_path(spark, "spellings")
    lines.select(F.explode(F.array(*cells)).alias("c")).select("c.*").distinct().repartition(
        spark.sparkContext.defaultParallelism).write.partitionBy("column_name").parquet(path)
    return spark.read.schema("cell string, column_name string").parquet(path)


def annotate(canonical_raw: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Parse every line and attach the validity checks (no row is removed here).

    Input: output of ``to_canonical`` (one row per distinct line). Output keeps
    the raw text (for quarantine and audit), the parsed panel values, one
    boolean column per drop reason and ``is_dropped``.

    Text columns repeat a limited vocabulary, so each rule runs once per distinct
    spelling and its result is sent to the lines, which stay where they are. A column
    with too many spellings for that is read line by line. ``vocabulary`` is the frame the
    spellings are read from (default: the input); the raw scan spares a second de-duplication.
    """
    spellings = _spellings(canonical_raw if vocabulary is None else vocabulary)
    found = {r["column_name"]: r["count"] for r in spellings.groupBy("column_name").count().collect()}
    staged = canonical_raw.select(
        "*",
        *[T.null_cells(F.col(RAW_TEXT[c])).alias(f"_cell_{c}") for c in R.CANONICAL_COLUMNS],
    )
    cells = {c: F.col(f"_cell_{c}") for c in R.CANONICAL_COLUMNS}
    for name, (rule, outs) in TEXT_RULES.items():
        if found.get(name, 0) > SENT_SPELLINGS:
            staged = rule(staged, f"_cell_{name}")
            continue
        own = spellings.where(F.col("column_name") == name).select(F.col("cell").alias("_spelling"))
        mapped = rule(own, "_spelling").select("_spelling", *outs)
        staged = staged.join(F.broadcast(mapped), cells[name].eqNullSafe(F.col("_spelling")), "left").drop("_spelling")
    amounts = {c: T.parse_amount(cells[c]) for c in ("quantity", "production", "cost")}
    parsed = staged.select("*", *[v.alias(c) for c, v in amounts.items()])
    parsed = parsed.select("*", *[
        T.amount_failure_from(cells[c], F.col(c)).alias(f"_failed_{c}") for c in amounts
    ])
    q, p, c = F.col("quantity"), F.col("production"), F.col("cost")
    derived = parsed.select(
        "*",
        (p * F.col("_factor")).alias("production_quintals"),
        (q / R.QUINTALS_PER_TONNE).alias("quantity_tons"),
        (p * F.col("_factor") / R.QUINTALS_PER_TONNE).alias("production_tons"),
        F.when(q != 0, F.try_divide(c, q)).alias("cost_per_unit"),
        F.when(q != 0, F.try_divide(p * F.col("_factor"), q)).alias("production_efficiency"),
    )
    checks = {
        "missing_quantity": q.isNull(),
        "missing_production": p.isNull(),
        "nonpositive_quantity": F.coalesce(q <= 0, F.lit(False)),
        "negative_production": F.coalesce(p < 0, F.lit(False)),
        "missing_cost": c.isNull(),
        "negative_cost": F.coalesce(c < 0, F.lit(False)),
        "missing_state": F.col("state") == "",
        "missing_crop": F.col("crop") == "",
    }
    other = F.lit(False)
    for cond in checks.values():
        other = other | cond
    checks["nonfinite_ratio"] = ~other & ~(
        _finite(F.col("cost_per_unit")) & _finite(F.col("production_efficiency"))
    )
    flagged = derived.select("*", *[cond.alias(f"drop_{name}") for name, cond in checks.items()])
    any_reason = F.lit(False)
    for name in DROP_REASONS:
        any_reason = any_reason | F.col(f"drop_{name}")
    return flagged.withColumn("is_dropped", any_reason).drop(*[f"_cell_{c}" for c in R.CANONICAL_COLUMNS], "_factor")


def distinct_lines(canonical_raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Repeats of a line are identical copies, so a plain ``distinct`` removes them. Nearly
    all lines are there once, so they are dealt out by their key first: adding them up
    where they lie would fill the memory of a large task and spill, and remove hardly any.
    """
    return canonical_raw.repartition("source_file", "line_no").distinct()


def single_lines(canonical_raw: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_lines`; of large tables, only lines whose key comes more than once are moved.

    Keys are told apart by a hash. Two lines that share one by chance are compared as a
    whole, so both stay.
    """
    if canonical_raw.count() <= DEALT_LINES:
        return distinct_lines(canonical_raw)
    keyed = canonical_raw.withColumn("_key", F.xxhash64("source_file", "line_no"))
    again = written(keyed.select("_key").repartition("_key").groupBy("_key").count().where("count > 1").select("_key"), "repeated-lines")
    if again.count() > SENT_KEYS:
        return distinct_lines(canonical_raw)
    part = lambda how: keyed.join(F.broadcast(again), "_key", how).drop("_key")
    return part("left_anti").unionByName(distinct_lines(part("left_semi")))


def clean_panel(annotated: DataFrame) -> DataFrame:
    return annotated.filter(~F.col("is_dropped")).select(*PANEL_COLUMNS)


def quarantine(annotated: DataFrame) -> DataFrame:
    """Dropped lines with their raw text and the list of reasons they met."""
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"drop_{r}"), F.lit(r)) for r in DROP_REASONS
    ]))
    raw_cols = [F.col(v).alias(k) for k, v in RAW_TEXT.items()]
    return annotated.filter(F.col("is_dropped")).select(
        "source_file", "line_no", *raw_cols, reasons.alias("reasons")
    )


def drop_reason_counts(annotated: DataFrame) -> DataFrame:
    """One row per reason met by at least one line, plus total = distinct dropped lines."""
    counts = annotated.agg(
        *[F.count_if(F.col(f"drop_{r}")).alias(r) for r in DROP_REASONS],
        F.count_if(F.col("is_dropped")).alias("total"),
    )
    names = list(DROP_REASONS) + ["total"]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(n).cast("bigint").alias("n_rows")) for n in names
    ])).alias("r")).select("r.*")
    return stacked.filter((F.col("n_rows") > 0) | (F.col("reason") == "total"))


def coercion_failure_counts(annotated: DataFrame) -> DataFrame:
    """Per numeric column, cells whose text is not a missing token yet does not parse."""
    cols = ("quantity", "production", "cost")
    counts = annotated.agg(*[F.count_if(F.col(f"_failed_{c}")).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_failed")) for c in cols
    ])).alias("r")).select("r.*")
    return stacked.filter(F.col("n_failed") > 0)


def _trim_changes(annotated: DataFrame) -> Column:
    total = F.lit(0)
    for c in R.TEXT_COLUMNS:
        raw = T.null_cells(F.col(RAW_TEXT[c]))
        changed = F.length(F.coalesce(raw, F.lit(""))) != F.length(F.coalesce(T.collapse_ws(raw), F.lit("")))
        total = total + changed.cast("int")
    return total


def _case_changes() -> Column:
    """Cells whose canonical text differs from the trimmed text only by more than case folding."""
    total = F.lit(0)
    for c in ("state", "crop", "recommended_zone"):
        raw = T.collapse_ws(T.null_cells(F.col(RAW_TEXT[c])))
        total = total + F.coalesce(raw != F.col(c), F.lit(False)).cast("int")
    return total


def quality_report(annotated: DataFrame) -> DataFrame:
    """One-row audit: rows in/out, trims, case fixes, unit counts and fallbacks, coercions."""
    clean = ~F.col("is_dropped")
    totals = annotated.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(clean).alias("rows_out"),
        F.sum(_trim_changes(annotated)).alias("string_trims"),
        F.sum(_case_changes()).alias("case_fixes"),
        F.count_if(clean & (F.col("unit") == "Unknown")).alias("unit_fallbacks"),
        *[F.count_if(F.col(f"_failed_{c}")).alias(f"failed_{c}") for c in ("quantity", "production", "cost")],
    )
    units = (
        annotated.filter(clean).groupBy("unit").count()
        .agg(F.map_from_entries(F.collect_list(F.struct("unit", F.col("count").cast("bigint")))).alias("unit_counts"))
    )
    coerced = F.map_from_entries(F.filter(
        F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"failed_{c}").cast("bigint").alias("v"))
                  for c in ("quantity", "production", "cost")]),
        lambda e: e["v"] > 0,
    ))
    return totals.crossJoin(units).select(
        F.col("rows_in").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_dropped"),
        F.coalesce(F.col("string_trims"), F.lit(0)).cast("bigint").alias("string_trims"),
        F.coalesce(F.col("case_fixes"), F.lit(0)).cast("bigint").alias("case_fixes"),
        F.coalesce(F.col("unit_counts"), F.create_map().cast("map<string,bigint>")).alias("unit_counts"),
        F.col("unit_fallbacks").cast("bigint"),
        coerced.alias("coerced"),
    )


def unit_histogram(panel: DataFrame) -> DataFrame:
    """Clean rows per canonical unit and the quintal factor applied to them."""
    return (
        panel.groupBy("unit").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("unit", "n_rows", T.quintal_factor(F.col("unit")).alias("quintal_factor"))
        .orderBy(F.desc("n_rows"), "unit")
    )


def unknown_state_names(lines: DataFrame) -> DataFrame:
    """Raw state spellings that are not a known state, with the lines carrying each."""
    raw = F.col("state")
    return (
        lines.groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(~T.is_known_state(F.col("raw")))
        .select("raw", T.canonical_state(F.col("raw")).alias("canonical"), "n_rows")
        .orderBy(F.desc("n_rows"), F.asc_nulls_first("raw"))
    )
