"""Column functions that turn delivered text into canonical panel values.

Each function takes and returns a ``Column`` built only from Spark SQL
expressions, so cleaning runs inside whole-stage code generation on the
executors, row by row, with no Python in the data path and no shuffle. The
reference tables are small literal maps (see ``refdata``).
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import refdata as R

# Java regex: with (?U) \s also matches Unicode white space such as U+00A0.
_WS = r"(?U)\s+"
# A decimal number: optional sign, digits with optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _map_literal(table: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])


def collapse_ws(c: Column) -> Column:
    """Trim and collapse every run of white space (Unicode too) to one blank."""
    return F.trim(F.regexp_replace(c, _WS, " "))


def lower_key(c: Column) -> Column:
    """Trimmed, collapsed, lower-cased text."""
    return F.lower(collapse_ws(c))


def null_cells(c: Column) -> Column:
    """Null for the exact cell values a delivered file uses for "no value"."""
    return F.when(~c.isin(*R.CELL_NULL_TOKENS), c)


def py_title(c: Column) -> Column:
    """Title case: a cased letter after a non-cased character is upper, others lower."""
    cased = r"[\p{Lu}\p{Ll}\p{Lt}]"
    chars = F.transform(
        F.sequence(F.lit(1), F.length(c)),
        lambda i: F.when(
            (i == 1) | ~F.substring(c, i - 1, 1).rlike(cased),
            F.upper(F.substring(c, i, 1)),
        ).otherwise(F.lower(F.substring(c, i, 1))),
    )
    return F.when(c.isNull(), c).when(F.length(c) == 0, F.lit("")).otherwise(
        F.array_join(chars, "")
    )


# ---------------------------------------------------------------- amounts
def amount_key(c: Column) -> Column:
    return lower_key(c)


def is_amount_null_token(key: Column) -> Column:
    return key.isin(*R.AMOUNT_MISSING_TOKENS, *R.AMOUNT_SUPPRESSED_TOKENS)


_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_amount(c: Column) -> Column:
    """Parse messy numeric text (separators, currency marks, tokens) to double or null.

    Plain decimal text (the common case) is cast directly; only other text goes
    through token, currency and separator handling.
    """
    key = amount_key(c)
    stripped = F.regexp_replace(key, r"[₹$€£,]|(?U)\s", "")
    stripped = F.regexp_replace(stripped, r"(inr|rs\.?|rupees)[:.]?", "")
    slow = F.when(
        ~is_amount_null_token(key) & stripped.rlike(NUMBER_PATTERN),
        stripped.try_cast("double"),
    )
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double")).otherwise(slow)


def amount_failure_from(c: Column, parsed: Column) -> Column:
    """Failure flag given the already parsed value (avoids parsing twice)."""
    return F.coalesce(parsed.isNull() & c.isNotNull() & ~is_amount_null_token(amount_key(c)), F.lit(False))


def amount_is_failure(c: Column) -> Column:
    """True when non-null text is not a missing token yet does not parse."""
    key = amount_key(c)
    return F.coalesce(~is_amount_null_token(key) & parse_amount(c).isNull(), F.lit(False))


# ---------------------------------------------------------------- years
def parse_year(c: Column) -> Column:
    """First run of four digits as the crop year; implausible or absent gives the fallback."""
    found = F.regexp_extract(F.coalesce(c, F.lit("")), r"([0-9]{4})", 1).try_cast("int")
    return F.when(found.between(1900, 2100), found).otherwise(F.lit(R.YEAR_FALLBACK)).cast("int")


# ---------------------------------------------------------------- states
def state_key(c: Column) -> Column:
    key = F.regexp_replace(F.lower(c), _WS, " ")
    return F.regexp_replace(key, r"^[ _-]+|[ _-]+$", "")


def state_alias(c: Column) -> Column:
    """Canonical name when the spelling is a known state alias, else null."""
    key = state_key(c)
    table = _map_literal(R.STATE_ALIASES)
    return F.coalesce(
        F.element_at(table, key),
        F.element_at(table, F.regexp_replace(key, " ", "")),
    )


def canonical_state(c: Column) -> Column:
    """Canonical state; unknown spellings get capitalised words; missing gives ''."""
    key = state_key(c)
    return (
        F.when(c.isNull() | (key == ""), F.lit(""))
        .otherwise(F.coalesce(state_alias(c), F.initcap(key)))
    )


def is_known_state(c: Column) -> Column:
    return F.coalesce(
        F.when(state_key(c) != "", state_alias(c).isNotNull()), F.lit(False)
    )


# ---------------------------------------------------------------- crops
def canonical_crop(c: Column) -> Column:
    """Canonical crop through the alias table, else capitalised words; missing gives ''."""
    key = lower_key(c)
    return (
        F.when(c.isNull() | (key == ""), F.lit(""))
        .otherwise(F.coalesce(F.element_at(_map_literal(R.CROP_ALIASES), key), F.initcap(key)))
    )


def crop_group(canonical: Column) -> Column:
    """Commodity group of a canonical crop: Other when unlisted, Unknown when empty."""
    return (
        F.when(canonical.isNull() | (canonical == ""), F.lit("Unknown"))
        .otherwise(F.coalesce(F.element_at(_map_literal(R.CROP_GROUP), canonical), F.lit("Other")))
    )


# ---------------------------------------------------------------- units
def unit_key(c: Column) -> Column:
    return lower_key(F.regexp_replace(c, "_", " "))


def canonical_unit(c: Column) -> Column:
    """Unknown, Tons or Quintals for the known spellings, else the title-cased text."""
    key = unit_key(c)
    return (
        F.when(c.isNull() | key.isin(*R.MISSING_UNIT_TOKENS), F.lit("Unknown"))
        .when(key.isin(*R.MASS_UNIT_TOKENS), F.lit("Tons"))
        .when(key.isin(*R.COUNT_UNIT_TOKENS), F.lit("Quintals"))
        .otherwise(py_title(F.trim(F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", ""))))
    )


def quintal_factor(canonical_unit_col: Column) -> Column:
    """Multiplier to quintals of a canonical unit; unknown units count as quintals."""
    return F.coalesce(
        F.element_at(_map_literal(R.UNIT_TO_QUINTAL_FACTOR), F.lower(canonical_unit_col)),
        F.lit(1.0),
    )


# ---------------------------------------------------------------- seasons
def season_key(c: Column) -> Column:
    return lower_key(F.regexp_replace(c, "_", " "))


def parse_season(c: Column, key: Column | None = None) -> Column:
    """struct(season_name, season_duration) from free season text.

    ``key`` may name a column already holding ``season_key(c)`` so the many
    comparisons below read one value instead of recomputing it.
    """
    t = season_key(c) if key is None else key
    lookup = R.SEASON_LOOKUP

    def pair(name, duration):
        return F.struct(F.lit(name).alias("season_name"), F.lit(duration).alias("season_duration"))

    duration_in_text = F.lit("Medium")
    for token in reversed(R.DURATION_TOKENS):
        duration_in_text = F.when(t.contains(token), F.lit(token.capitalize())).otherwise(duration_in_text)

    expr = F.when(c.isNull() | (t == ""), pair("Unknown", "Medium"))
    for text, (name, duration) in lookup.items():
        expr = expr.when(t == text, pair(name, duration))
    for token, name in R.SEASON_TOKENS:
        expr = expr.when(
            t.contains(token),
            F.struct(F.lit(name).alias("season_name"), duration_in_text.alias("season_duration")),
        )
    for token in R.DURATION_TOKENS:
        name, duration = lookup[token]
        expr = expr.when(t.contains(token), pair(name, duration))
    return expr.otherwise(pair("Other", "Medium"))


# ---------------------------------------------------------------- zones
_ZONE_STRIP = r"^[ \-–—:]+|[ \-–—:]+$"


def _zone_parts(df: DataFrame, text_col: str, scope_col: str, name_col: str) -> DataFrame:
    """Add (scope, name) of the collapsed zone text in ``text_col``.

    Built in stages of named columns so every expression references plain
    columns; the parse is then a short CASE over them.
    """
    t = F.col(text_col)
    sep = F.lit(None).cast("string")
    for s in reversed(R.ZONE_SEPARATORS):
        sep = F.when(F.position(F.lit(s), t) > 0, F.lit(s)).otherwise(sep)
    staged = df.withColumn("_zone_sep", sep)
    pos = F.position(F.col("_zone_sep"), t)
    staged = staged.withColumn("_zone_head", F.lower(F.trim(t.substr(F.lit(1), pos - 1)))).withColumn(
        "_zone_tail", F.trim(t.substr(pos + F.length(F.col("_zone_sep")), F.lit(1 << 30)))
    )
    lowered = F.lower(t)
    head, tail, has_sep = F.col("_zone_head"), F.col("_zone_tail"), F.col("_zone_sep").isNotNull()
    scope = F.when(t.isNull() | (t == ""), F.lit("State"))
    name = F.when(t.isNull() | (t == ""), F.lit("Unknown"))
    for word, label in R.ZONE_HEAD_SCOPES:
        cond = has_sep & head.startswith(word)
        scope, name = scope.when(cond, F.lit(label)), name.when(cond, tail)
    for token, label in R.ZONE_TOKEN_SCOPES:
        n = len(token)
        rest = F.regexp_replace(t.substr(F.lit(n + 1), F.lit(1 << 30)), _ZONE_STRIP, "")
        front = F.regexp_replace(t.substr(F.lit(1), F.length(t) - n), _ZONE_STRIP, "")
        starts, ends = lowered.startswith(token), lowered.endswith(token)
        scope = scope.when(starts, F.lit(label)).when(ends, F.lit(label))
        name = name.when(starts, F.when(rest == "", t).otherwise(rest)).when(
            ends, F.when(front == "", t).otherwise(front)
        )
    return staged.withColumn(scope_col, scope.otherwise(F.lit("State"))).withColumn(
        name_col, name.otherwise(t)
    ).drop("_zone_sep", "_zone_head", "_zone_tail")


def with_zone(df: DataFrame, raw_col: str, canonical_col: str = "recommended_zone",
              scope_col: str | None = "zone_scope", name_col: str | None = "zone_name") -> DataFrame:
    """Add the canonical zone '<Scope> - <Name>' of ``raw_col`` and its parsed scope and name.

    Null or empty text gives Unknown (scope State, name Unknown). An
    all-lower-case name is title-cased. Scope and name are parsed again from
    the canonical form, so they agree with what is stored.
    """
    staged = df.withColumn("_zone_t", collapse_ws(F.col(raw_col)))
    staged = _zone_parts(staged, "_zone_t", "_zone_s0", "_zone_n0")
    n0 = F.col("_zone_n0")
    titled = F.when(n0 == F.lower(n0), py_title(n0)).otherwise(n0)
    staged = staged.withColumn(
        canonical_col,
        F.when(F.col("_zone_t").isNull() | (F.col("_zone_t") == ""), F.lit("Unknown")).otherwise(
            F.concat(F.col("_zone_s0"), F.lit(" - "), titled)
        ),
    ).drop("_zone_t", "_zone_s0", "_zone_n0")
    if scope_col is None and name_col is None:
        return staged
    staged = staged.withColumn("_zone_t2", F.col(canonical_col))
    out = _zone_parts(staged, "_zone_t2", scope_col or "_zone_s1", name_col or "_zone_n1")
    return out.drop("_zone_t2", "_zone_s1", "_zone_n1")


# ---------------------------------------------------------------- varieties
def clean_variety(c: Column) -> Column:
    """Variety text trimmed and collapsed, null as Unknown."""
    return F.coalesce(collapse_ws(c), F.lit("Unknown"))


def classify_variety(c: Column) -> Column:
    """First variety class whose pattern occurs in the name; else Named Variety or Other."""
    t = lower_key(c)
    expr = F.when(c.isNull() | (t == ""), F.lit("Unknown"))
    for label, tokens in R.VARIETY_PATTERNS:
        cond = F.lit(False)
        for tok in tokens:
            cond = cond | t.contains(tok)
        expr = expr.when(cond, F.lit(label))
    named = F.lit(False)
    for name in R.RECORDED_VARIETIES:
        named = named | t.contains(name.lower())
    return expr.when(named, F.lit("Named Variety")).otherwise(F.lit("Other"))


# ---------------------------------------------------------------- headers
_PUNCT = re.compile(r"[^a-z0-9 ]+")


def header_key(header: str) -> str:
    """Lower-case, non alphanumerics to blanks, blanks collapsed (metadata, not data)."""
    return " ".join(_PUNCT.sub(" ", str(header).lower()).split())
