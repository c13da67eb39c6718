"""Finds passwords, access keys and other secrets in texts, with SQL expressions only.

Known forms are found by pattern. Beyond them, every long string of letters and
digits is a candidate. Slashes, hyphens and underscores part strings, as they join
the short words of addresses, paths and names in code. A window slides over it, character counts are updated as
one character enters and one leaves, and the string is reported if the Shannon
entropy of any window reaches the bound of the string's character class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, the group that holds the secret and its least length.
KNOWN_FORMS = (("assign", ASSIGNMENT, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))

#: Strings that look random but are public: keys that name themselves examples, and single repeated characters.
ALLOWED = (r"(?i)example", r"^(.)\1*$")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+="
_CANDIDATE = r"(?<![A-Za-z0-9+])[A-Za-z0-9+]{%d,}={0,2}"
#: Spans that are gathered at once, and code points of text that are searched for the ends of one.
_GATHERED, _SEGMENT = 256, 1024


@dataclass(frozen=True)
class EntropyRule:
    """Least entropy in bits per character of a window, for hexadecimal strings, those without digits and others.

    Long words and names in code have no digits either, so the bound is higher
    there: it spares nearly all of them, but also about half of all random strings of
    20 letters and an eighth of those of 32.
    """

    window: int = 20
    hexadecimal: float = 3.2
    letters: float = 4.0
    other: float = 3.8


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rule: EntropyRule = EntropyRule(),
                 allowed: tuple[str, ...] = ALLOWED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id, the columns in ``keep``, and ``spans``: where its secrets stand.

    A span has ``start``, ``kind`` (its place in assign, access, hex, entropy) and
    ``end`` (exclusive), in code points, sorted. Matches of one kind don't overlap;
    those of different kinds may. Only spans found by entropy are subject to
    ``allowed``. Null and empty texts have none; repeated rows each get a result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [_spans(text, pattern, kind, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n)
             for kind, (_, pattern, group, least) in enumerate(KNOWN_FORMS)]
    found.append(_spans(text, _CANDIDATE % rule.window, len(KNOWN_FORMS), lambda m: _random(m, rule, allowed)))
    return docs.select(id_column, *keep, F.array_sort(F.concat(*found)).alias("spans"))


def _spans(text: Column, pattern: str, kind: int, wanted) -> Column:
    """Leftmost non-overlapping matches that are ``wanted``, placed by the lengths of what lies between."""
    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        hit = F.coalesce(wanted(pair["match"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(hit, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def gather(done: Column, first: Column, pairs: Column) -> Column:
        some = F.aggregate(F.slice(pairs, first, F.lit(_GATHERED)), F.struct(done["at"].alias("at"), empty.alias("spans")), step)
        return _once(some, lambda own: F.struct(own["at"].alias("at"), F.concat(done["parts"], F.array(own["spans"])).alias("parts")))

    # Each addition copies the array, so long ones are put together from parts.
    none = F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("parts"))
    placed = _once(pairs, lambda own: F.aggregate(
        F.sequence(F.lit(1), F.size(own), F.lit(_GATHERED)), none, lambda done, first: gather(done, first, own), lambda done: F.flatten(done["parts"])))
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _once(value: Column, use) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _random(string: Column, rule: EntropyRule, allowed: tuple[str, ...]) -> Column:
    bits = F.when(string.rlike("^[0-9a-fA-F]+$"), rule.hexadecimal).when(~string.rlike("[0-9]"), rule.letters).otherwise(rule.other)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    return ~harmless & (highest_entropy(string, rule.window) >= bits)


def highest_entropy(string: Column, window: int) -> Column:
    """The highest entropy of any ``window`` consecutive characters; 0 for shorter strings.

    With counts c in a window of w characters it is log2(w) - sum(c log2(c)) / w;
    a step changes only the terms of the entering and the leaving character.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    codes = F.transform(F.split(string, ""), lambda c: F.call_function("instr", F.lit(_ALPHABET), c))
    codes = F.filter(codes, lambda c: c > 0)
    term = lambda count: F.get(terms, count)

    def step(done: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        grown, shrunk = F.get(done["counts"], enters), F.get(done["counts"], leaves)
        change = term(grown + 1) - term(grown) + F.when(leaves > 0, term(shrunk - 1) - term(shrunk)).otherwise(0.0)
        total = F.when(enters == leaves, done["total"]).otherwise(done["total"] + change)
        counts = F.transform(done["counts"], lambda c, k: c + (k == enters).cast("int") - ((k == leaves) & (leaves > 0)).cast("int"))
        seen = done["seen"] + 1
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"),
                        F.when(seen >= window, F.least(done["least"], total)).otherwise(done["least"]).alias("least"))

    none = F.array_repeat(F.lit(0), window)
    pairs = F.zip_with(codes, F.slice(F.concat(none, codes), F.lit(1), F.size(codes)),
                       lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("seen"), F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(pairs, start, step, lambda done: F.lit(math.log2(window)) - done["least"] / window)


def describe(spans: Column, kinds: int | None = None) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas; only the first ``kinds`` kinds, if given."""
    names = F.array(*(F.lit(form[0]) for form in KNOWN_FORMS), F.lit("entropy"))
    chosen = F.filter(spans, lambda s: s["kind"] < kinds) if kinds else spans
    return F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    def between(segments: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / _SEGMENT).cast("int"), F.floor(end / _SEGMENT).cast("int")
        return F.substring(F.array_join(F.slice(segments, first + 1, last - first + 1), ""), start % _SEGMENT + 1, end - start)

    def masked(segments: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            new = span["start"] >= done["at"]
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(new, F.concat(
                done["text"], between(segments, done["at"], span["start"]), F.lit(mask))).otherwise(done["text"]).alias("text"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], between(segments, done["at"], F.length(text))))

    # A place in a long text is found from its start, so the text is cut into segments first.
    cut = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % _SEGMENT), F.lit(0))
    return F.when(F.size(spans) > 0, _once(cut, masked)).otherwise(text)
