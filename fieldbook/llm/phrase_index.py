"""A positional inverted index of documents, and searches of test items in it.

The index is a table: each row covers some megabytes of documents and holds, for
every word in them, its sorted positions. Rows are searched on their own, so an
index of any size is searched in parallel and without a shuffle. A phrase is found
from its rarest word: that word's positions, less its place in the phrase, are
intersected with those of the next rarest word, and so on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fieldbook.llm.words import ALPHANUMERIC, chunks
from fieldbook.session import scratch_path, written

#: Bytes of test items searched at once; more items are searched in several turns.
QUERY_BYTES = 16 << 20
_CANDIDATES = 1 << 21


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the index of all words of all rows under the checkpoint folder and returns it.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and all non-ASCII. A
    null text has none. ``words`` are 64-bit hashes, sorted; the positions of word i
    follow those of word i - 1, ``counts[i]`` of them.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = StructType().add("ids", ArrayType(chosen.schema["id"].dataType)).add("sizes", "binary").add(
        "words", "binary").add("counts", "binary").add("positions", "binary")
    types = to_arrow_schema(schema)

    def index(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1), ALPHANUMERIC):
                order = np.argsort(chunk.hash, kind="stable")
                ranked = chunk.hash[order]
                starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
                ids = batch.column(0).slice(chunk.first, chunk.rows).to_pylist()
                arrays = (np.diff(chunk.bounds), ranked[starts], np.diff(starts, append=len(ranked)), order)
                packed = [x.astype(kind).tobytes() for x, kind in zip(arrays, (np.int32, np.uint64, np.int32, np.int32), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([x], t.type) for x, t in zip([ids, *packed], types, strict=True)],
                                                 schema=types)

    path = scratch_path(docs.sparkSession, "phrase-index")
    # Results of several searches are put together by block, and two blocks may hold the same texts.
    chosen.mapInArrow(index, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Items(NamedTuple):
    ids: list
    words: np.ndarray
    windows: dict[int, np.ndarray]
    item: np.ndarray


def _prepared(rows: list, window: int) -> _Items:
    """The items' words, and the start of every window by its length."""
    ids = [row.id for row in rows]
    parts = list(chunks(pa.array([row.text for row in rows], pa.string()), ALPHANUMERIC))
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    starts = np.cumsum(sizes) - sizes
    windows: dict[int, list] = {}
    for start, size in zip(starts[sizes > 0], sizes[sizes > 0], strict=True):
        length = min(window, int(size))
        windows.setdefault(length, []).append(np.arange(start, start + size - length + 1))
    return _Items(ids, np.concatenate([part.hash for part in parts]),
                  {length: np.concatenate(found) for length, found in windows.items()},
                  np.repeat(np.arange(len(ids)), sizes))


def search(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 0, item_id: str = "item_id",
           item_text: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Every indexed document with the places and items that share ``window`` consecutive words with it.

    Returns ``id``, ``n_words``, ``spans`` (start and end of each match, as word
    numbers), ``items`` (those matched word for word) and ``near_items``: items of
    which one window's words all stand within ``slack`` words of the rarest one, in
    any order (none if ``slack`` is 0). An item of fewer words is one window; one
    without words, or null, matches nothing. Items are searched ``query_bytes`` at a
    time, so any number of them fits, also of copies of one text; repeated rows count once.
    """
    asked = written(items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct(),
                    "phrase-items")
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    turns = total // query_bytes + 1
    found = None
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(turns)) == turn).collect()
        part = _search(index, _prepared(rows, window) if rows else None, slack, asked.schema["id"].dataType)
        found = part if found is None else found.unionByName(part)
    if turns == 1:
        return found.drop("block", "row")
    joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
    return found.groupBy("block", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), joined("spans"),
                                             joined("items"), joined("near_items")).drop("block", "row")


def words_hit(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    step = lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("n"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda done: done["n"])


def _search(index: DataFrame, items: _Items | None, slack: int, item_type) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(items)
    spans = ArrayType(StructType().add("start", "integer").add("end", "integer"))
    schema = StructType().add("block", "long").add("row", "integer").add("id", index.schema["ids"].dataType.elementType).add(
        "n_words", "long").add("spans", spans).add("items", ArrayType(item_type)).add("near_items", ArrayType(item_type))
    types = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("ids")[i].as_py()
                sizes, counts, positions = (np.frombuffer(batch.column(n)[i].as_buffer(), np.int32) for n in ("sizes", "counts", "positions"))
                words = np.frombuffer(batch.column("words")[i].as_buffer(), np.uint64)
                bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                own: list[tuple[list, set, set]] = [([], set(), set()) for _ in ids]
                if shared.value is not None and len(words):
                    for doc, item, start, end in _matches(shared.value, words, counts, positions, bounds):
                        spans_, exact, _ = own[doc]
                        exact.add(shared.value.ids[item])
                        if spans_ and start <= spans_[-1]["end"] and start >= spans_[-1]["start"]:
                            spans_[-1]["end"] = max(end, spans_[-1]["end"])
                        else:
                            spans_.append({"start": start, "end": end})
                    for doc, item in _near(shared.value, words, counts, positions, bounds, slack) if slack else ():
                        own[doc][2].add(shared.value.ids[item])
                block = int(batch.column("block")[i].as_py())
                columns = [[block] * len(ids), range(len(ids)), ids, sizes.tolist(), *([list(x[k]) for x in own] for k in range(3))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

    return index.mapInArrow(run, schema)


def _candidates(items: _Items, words: np.ndarray, counts: np.ndarray, positions: np.ndarray, bounds: np.ndarray):
    """Windows all of whose words occur, with the places of their rarest word, some millions at a time.

    Yields the terms of each candidate's window from the rarest on, their offsets,
    the window and the rarest word's position.
    """
    term = np.minimum(np.searchsorted(words, items.words), len(words) - 1)
    count = np.where(words[term] == items.words, counts[term], 0)
    first = np.cumsum(counts, dtype=np.int64) - counts
    for length, starts in items.windows.items():
        places = starts[:, None] + np.arange(length)
        places = places[(count[places] > 0).all(axis=1)]
        order = np.argsort(count[places], axis=1, kind="stable")
        rarest = np.take_along_axis(places, order[:, :1], 1)[:, 0]
        sizes = np.cumsum(count[rarest], dtype=np.int64)
        low = 0
        while low < len(places):
            done = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, done + _CANDIDATES, "right")))
            n = count[rarest[low:high]]
            window = np.repeat(np.arange(low, high), n)
            within = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
            yield length, places, order, term, window, positions[first[term[rarest[window]]] + within].astype(np.int64)
            low = high


def _matches(items: _Items, words, counts, positions, bounds):
    """Document, item, first word and end of every exact match, in order of place."""
    term_at = np.empty(len(positions), np.int32)
    term_at[positions] = np.repeat(np.arange(len(words), dtype=np.int32), counts)
    found = []
    for length, places, order, term, window, position in _candidates(items, words, counts, positions, bounds):
        start = position - order[window, 0]
        doc = np.searchsorted(bounds, position, "right") - 1
        keep = (start >= bounds[doc]) & (start + length <= bounds[doc + 1])
        window, start, doc = window[keep], start[keep], doc[keep]
        for k in range(1, length):
            offset = order[window, k]
            keep = term_at[start + offset] == term[places[window, 0] + offset]
            window, start, doc = window[keep], start[keep], doc[keep]
        found.append(np.stack([doc, items.item[places[window, 0]], start - bounds[doc], start - bounds[doc] + length], 1))
    if found:
        every = np.concatenate(found)
        yield from every[np.lexsort((every[:, 2], every[:, 0]))].tolist()


def _near(items: _Items, words, counts, positions, bounds, slack: int):
    """Document and item wherever all words of a window stand near its rarest one."""
    size = len(positions) + 1
    keys = np.repeat(np.arange(len(words), dtype=np.int64), counts) * size + positions
    for length, places, order, term, window, position in _candidates(items, words, counts, positions, bounds):
        doc = np.searchsorted(bounds, position, "right") - 1
        for k in range(1, length):
            low, high = np.maximum(position - slack, bounds[doc]), np.minimum(position + slack, bounds[doc + 1] - 1)
            own = term[places[window, 0] + order[window, k]].astype(np.int64) * size
            at = np.searchsorted(keys, own + low)
            keep = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= own + high)
            window, position, doc = window[keep], position[keep], doc[keep]
        yield from set(zip(doc.tolist(), items.item[places[window, 0]].tolist(), strict=True))
