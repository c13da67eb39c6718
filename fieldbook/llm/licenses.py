"""Finds licence phrases and licence notices in texts, with SQL expressions only.

Phrases are found word for word. Notices may be reworded: a block of text counts
if it contains most of a template's different words, and those that name the
licence. The join of blocks with
templates is exact. Template words are ranked by how many documents have them,
rarest first; a block that contains enough of a template must share one of the
template's rarest words, so only blocks with such a word are built and joined,
and those with too few template words left after it are dropped unseen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Licence phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Common licence notices, whole or their opening words, and their labels.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files", "mit"),
    ("this project is released under the terms of the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation", "gpl"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
     "general public license as published by the free software foundation", "agpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license as published by the free software foundation", "lgpl"),
    ("this work is licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution noderivatives 4 0 international license", "cc-by-nd"),
    ("this work is licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", "cc-by-nc-nd"),
    ("this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "cc-by-nc-sa"),
)

#: Words that name a licence: a block without them isn't that notice, however many of the others it has.
NAMES = ("apache", "gnu", "mit")

#: Words that make another licence of a similar notice: a block with others than the notice's own isn't that notice.
QUALIFIERS = ("affero", "lesser", "noncommercial", "noderivatives", "sharealike")


def _phrase_pattern(phrase: str) -> str:
    """Matches a phrase's first word where the others follow it, so that overlapping places count."""
    first, *rest = phrase.split()
    following = "".join(_GAP + word for word in rest)
    return f"(?i)(?<!{WORD}){first}(?={following}(?!{WORD}))"


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
                  containment: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every row's whole text.

    Returns the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the first and last place's word number, from 0, or null),
    ``base_labels``, ``labels`` (notices' too) and ``score``: 1 with a phrase, else
    the largest share of a notice's words that a block has, if that reaches
    ``containment``, else 0. Words are runs of ASCII letters, digits and all
    non-ASCII; A-Z equals a-z. A null text counts as empty. Repeated rows each get
    a result. ``notices`` are a few short texts, sent to every task.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    patterns = {phrase: _phrase_pattern(phrase) for phrase in phrases}
    any_phrase = "|".join(f"(?:{p})" for p in patterns.values())
    words = lambda t: F.regexp_count(t, F.lit(WORD + "+")).cast("long")
    parts = F.split(text, any_phrase)
    has = text.rlike(any_phrase)
    counts = F.array(*(F.struct(F.regexp_count(text, F.lit(p)).cast("long").alias("n"), F.lit(phrases[k]).alias("label"))
                       for k, p in patterns.items()))
    based = docs.select(
        F.col(id_column).alias("_id"), words(text).alias("n_words"),
        F.when(has, F.filter(counts, lambda c: c["n"] > 0)).alias("_found"),
        F.when(has, words(F.get(parts, F.lit(0)))).alias("first_word"),
        F.when(has, words(F.element_at(parts, -1)) + 1).alias("_after"))
    noticed = notice_blocks(docs, notices, containment, id_column, text_column).groupBy(F.col(id_column).alias("_of")).agg(
        F.collect_set("label").alias("_notices"), F.max("score").alias("_score"))
    base = F.coalesce(F.transform("_found", lambda c: c["label"]), F.array().cast("array<string>"))
    joined = based.join(noticed, F.col("_id").eqNullSafe(F.col("_of")), "left")
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return joined.select(
        F.col("_id").alias(id_column), "n_words",
        F.coalesce(F.aggregate("_found", F.lit(0).cast("long"), lambda n, c: n + c["n"]), F.lit(0)).alias("n_base"),
        "first_word", (F.col("n_words") - F.col("_after")).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.coalesce("_notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"))


def notice_blocks(docs: DataFrame, notices: tuple[tuple[str, str], ...], containment: float, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Every block of text that contains at least ``containment`` of a notice's different words.

    It must also contain those of ``NAMES`` that the notice has, and the same ``QUALIFIERS``. Blocks are twice as
    long as the longest notice and start every half of that.
    Returns the id, ``start`` (word number), ``label`` and ``score``.
    """
    sets = [(label, sorted(set(notice.lower().split()))) for notice, label in notices]
    step = max(len(notice.split()) for notice, _ in notices)
    vocabulary = sorted(set().union(*(own for _, own in sets)))
    listed = F.array(*map(F.lit, vocabulary))
    lower = F.translate(F.coalesce(F.col(text_column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD + "+"), F.lit(0))
    frequency = dict(docs.select(F.explode(F.array_intersect(listed, words)).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))

    rows, rare = [], set()
    for label, own in sets:
        needed, ranked = math.ceil(containment * len(own) - 1e-9), sorted(own, key=order.index)
        prefix = ranked[:len(own) - needed + 1]
        rare |= {w for w in prefix if w in frequency}
        rows += [(label, order.index(w) + 1, len(own) - i, len(own), needed, [order.index(x) + 1 for x in ranked],
                  [order.index(x) + 1 for x in own if x in NAMES or x in QUALIFIERS],
                  [order.index(x) + 1 for x in vocabulary if x in QUALIFIERS and x not in own])
                 for i, w in enumerate(prefix)]
    templates = docs.sparkSession.createDataFrame(
        rows, "label string, rank int, left int, size int, needed int, ranks array<int>, names array<int>, others array<int>")

    candidates = docs.where(F.col(text_column).rlike(f"(?i)(?<!{WORD})(?:{'|'.join(sorted(rare)) or '(?!)'})(?!{WORD})"))
    ranked_words = F.array(*map(F.lit, order))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    blocks = candidates.select(F.col(id_column), words.alias("words")).select(id_column, F.explode(F.transform(
        starts, lambda s: F.struct(s.alias("start"), F.array_intersect(F.slice("words", s + 1, F.lit(2 * step)), ranked_words).alias("own")))).alias("b"))
    least = min(row[4] for row in rows)
    blocks = blocks.where(F.size("b.own") >= least).select(id_column, "b.start", F.array_sort(F.transform(
        "b.own", lambda w: F.array_position(ranked_words, w).cast("int"))).alias("own"))
    pairs = blocks.select("*", F.posexplode("own").alias("place", "rank")).join(F.broadcast(templates), "rank")
    pairs = pairs.where(F.least(F.col("left"), F.size("own") - F.col("place")) >= F.col("needed"))
    shared = F.size(F.array_intersect("own", "ranks"))
    named = (F.size(F.array_except("names", "own")) == 0) & ~F.arrays_overlap("others", "own")
    return pairs.where((shared >= F.col("needed")) & named).select(id_column, "start", "label", (shared / F.col("size")).alias("score")).distinct()
