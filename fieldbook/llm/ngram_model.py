"""Interpolated modified Kneser-Ney language model over words.

Spark counts the n-grams and writes each table of the model as files of sorted
64-bit hashes with their numbers. Scoring tasks memory-map those files, so the
model is never loaded whole: a worker holds only the pages it looks at.

Words are counted first and numbered by their place in the stored word table.
Then every task adds up the n-grams of some megabytes of text, as word numbers,
and deals them out by their context, as packed arrays; n-grams after a single
word are spread further, so that a frequent word does not meet in one task. The
merged n-grams give the counts of their order, the totals of their contexts and,
one for each different left neighbour, the counts of the next lower order. Each
step's files are deleted once the next has been stored.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm.batches import measure_texts
from fieldbook.llm.words import SPACED, Chunk, chunks, multipliers, scramble
from fieldbook.session import scratch_path

_BEGIN, _END = np.uint64(0x5BE0CD19137E2179), np.uint64(0x1F83D9ABFB41BD6B)
#: N-grams a task gathers before it deals them out.
_GATHERED = 1_000_000
#: Files over which the n-grams after a single word are spread.
_SPREAD = 8
#: A count that doesn't fit in a byte: the file lists it apart.
_LARGE = 255
_GRAMS = "shard int, grams binary"


@dataclass(frozen=True)
class Table:
    """A stored table: files of sorted hashes by shard, how many entries come before each, and sums over its counts."""

    paths: tuple[str | None, ...]
    before: tuple[int, ...]
    columns: int
    entries: int
    total: int
    n1: int
    n2: int
    n3: int
    n4: int

    def discounts(self) -> np.ndarray:
        """What is taken off a count of 0, 1, 2, and 3 or more."""
        if not (self.n1 and self.n2 and self.n3):
            return np.array([0, 0.5, 0.75, 0.9])
        y = self.n1 / (self.n1 + 2 * self.n2)
        raw = [1 - 2 * y * self.n2 / self.n1, 2 - 3 * y * self.n3 / self.n2, 3 - 4 * y * self.n4 / self.n3]
        return np.array([0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(raw, 1))])


@dataclass(frozen=True)
class Model:
    """``words``: how often each word occurs. ``grams``, ``contexts``: by order, from 1 and from 2."""

    order: int
    words: Table
    grams: tuple[Table, ...]
    contexts: tuple[Table, ...]


def train(docs: DataFrame, order: int = 3, text_column: str = "text") -> Model:
    """Counts all words of all rows of ``docs`` and stores the model under the checkpoint folder.

    Words are lower-cased (A-Z) runs without ASCII white space; every text,
    also an empty or null one, ends with an end token that is counted too.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngram-model")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(text_column)
    with _short_lived_shuffles(spark):
        words, _, _ = _store(texts.mapInArrow(_counted(1, shards), _GRAMS), 1, shards, f"{folder}/words", whole=True)
        dealt = texts.mapInArrow(_counted(order, shards, words), _GRAMS)
        grams, contexts = [], []
        for size in range(order, 0, -1):
            table, context, dealt = _store(dealt, size, shards, f"{folder}/{size}")
            if size < order:
                _delete(f"{folder}/{size + 1}/dealt")
            grams.insert(0, table)
            if size > 1:
                contexts.insert(0, context)
    _delete(f"{folder}/1/dealt")
    return Model(order, words, tuple(grams), tuple(contexts))


@contextmanager
def _short_lived_shuffles(spark: SparkSession):
    """Spark deletes the shuffle files of each query when it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores every text: log10 probabilities by the model and by smoothed word frequencies.

    Returns the id, the columns in ``keep``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``base_score`` (word frequencies with
    0.1 added), ``score`` (the model) and ``perplexity`` (by the model, per
    token). Null texts count as empty; repeated rows each get their result.
    """
    def measure(chunk: Chunk):
        sequence, real = _sequence(chunk, model.order)
        places = np.flatnonzero(real)
        numbers, seen = _numbered(model.words, sequence, places)
        base = np.log10((seen + 0.1) / (model.words.total + 0.1 * (model.words.entries + 1)))
        found = np.log10(_probabilities(model, numbers, places))
        bounds = chunk.bounds + np.arange(chunk.rows + 1)
        tokens = np.diff(bounds)
        sums = [np.add.reduceat(x, bounds[:-1]) for x in ((seen > 0).astype(np.int64), base, found)]
        return tokens, *sums, 10 ** (-sums[2] / tokens)

    return measure_texts(docs, id_column, text_column, SPACED,
                         "n_tokens long, n_known long, base_score double, score double, perplexity double",
                         measure, keep)


def _sequence(chunk: Chunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a chunk, each text between begin tokens and one end token, and which are not begin tokens."""
    rows = np.arange(chunk.rows)
    sequence = np.full(len(chunk.hash) + chunk.rows * order, _BEGIN)
    real = np.zeros(len(sequence), bool)
    ends = chunk.bounds[1:] + rows * order + order - 1
    words = np.arange(len(chunk.hash)) + chunk.row_of_word() * order + order - 1
    sequence[words], sequence[ends] = chunk.hash, _END
    real[words] = real[ends] = True
    return sequence, real


def _numbered(words: Table, sequence: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens by number, and how often those at ``places`` were seen.

    Begin tokens are 0, known words and the end start from 1, and all unknown words share one number.
    """
    back, keys = pd.factorize(_key([sequence[places]]))
    place, seen = _lookup(words, keys, _shard([keys], keys, len(words.paths)))
    numbers = np.zeros(len(sequence), np.uint64)
    numbers[places] = (np.where(place < 0, words.entries, place) + 1)[back]
    return numbers, seen[back, 0]


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each n-gram given by its words' numbers (for each word given by its own hash)."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column, factor in zip(columns, multipliers(len(columns)), strict=True):
        total += column * factor
    return scramble(total)


def _shard(columns: list[np.ndarray], keys: np.ndarray, shards: int) -> np.ndarray:
    """Where n-grams are stored: those of one context together, unless it is a single word or the begin of a text."""
    kind = np.uint16 if shards <= 1 << 16 else np.int32  # numpy sorts short numbers much faster
    if len(columns) == 1:
        return (scramble(keys) % np.uint64(shards)).astype(kind)
    spread = scramble(columns[-1]) % np.uint64(_SPREAD)
    if len(columns) > 2:
        spread *= columns[-2] == 0
    return ((_key(columns[:-1]) + spread) % np.uint64(shards)).astype(kind)


def _added_up(columns: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Equal n-grams become one: their keys, sorted, their words and their summed counts."""
    keys = _key(columns)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    summed = np.add.reduceat(counts[order], starts) if len(keys) else counts
    return keys[starts], [c[order[starts]] for c in columns], summed


def _packed(columns: list[np.ndarray]) -> bytes:
    """Whole numbers in as few bytes as they need; the first column, best sorted, as differences."""
    header, body = [len(columns[0])], []
    for column in (np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]):
        width = max(1, (int(column.max()).bit_length() + 7) // 8)
        header.append(width)
        body.append(column.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return np.array(header, np.int64).tobytes() + pa.compress(b"".join(body), "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    size, *widths = np.frombuffer(data, np.int64, columns + 1).tolist()
    body = np.frombuffer(pa.decompress(data[8 * columns + 8:], size * sum(widths), "zstd"), np.uint8)
    out, at = [], 0
    for width in widths:
        column = np.zeros((size, 8), np.uint8)
        column[:, :width] = body[at:at + size * width].reshape(width, size).T
        out.append(column.view(np.uint64)[:, 0])
        at += size * width
    return [np.cumsum(out[0], dtype=np.uint64), *out[1:]]


def _by_shard(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts rows of one shard together, and where each shard's begin."""
    return np.argsort(shard, kind="stable"), np.cumsum([0, *np.bincount(shard, minlength=shards)])


def _dealt(columns: list[np.ndarray], shard: np.ndarray, shards: int) -> Iterator[tuple[int, bytes]]:
    """Packs the rows of each shard, sorted by the first column."""
    order = np.argsort(columns[0])
    own, bounds = _by_shard(shard[order], shards)
    order = order[own]
    for s in np.flatnonzero(np.diff(bounds)):
        yield int(s), _packed([c[order[bounds[s]:bounds[s + 1]]] for c in columns])


def _counted(order: int, shards: int, words: Table | None = None):
    """A function that counts the n-grams of a task's texts: of word numbers, or of word hashes without ``words``."""
    def deal(held):
        columns = [np.concatenate(column) for column in zip(*held, strict=True)]
        keys, grams, counts = _added_up(columns[:-1], columns[-1])
        rows = list(_dealt([*grams, counts], _shard(grams, keys, shards), shards))
        for low in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows[low:low + 64], strict=True), (pa.int32(), pa.binary()), strict=True)], names=["shard", "grams"])

    def run(batches):
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED):
                sequence, real = _sequence(chunk, order)
                places = np.flatnonzero(real)
                if words:
                    sequence, _ = _numbered(words, sequence, places)
                columns = [sequence[places - k] for k in range(order - 1, -1, -1)]
                counts = np.ones(len(places), np.int64)
                if order == 1:  # longer n-grams seldom occur twice in a few megabytes
                    _, columns, counts = _added_up(columns, counts)
                held.append([*columns, counts])
                if sum(len(part[0]) for part in held) >= _GATHERED:
                    yield from deal(held)
                    held = []
        if held:
            yield from deal(held)
    return run


def _joined(packs: pa.ChunkedArray, columns: int) -> list[np.ndarray]:
    parts = [_unpacked(pack.as_py(), columns) for pack in packs]
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _store(dealt: DataFrame, size: int, shards: int, folder: str, whole: bool = False) -> tuple[Table, Table | None, DataFrame | None]:
    """Merges the n-grams of each shard and writes their table and that of their contexts.

    Also returns the n-grams of one word less, each counted once for every
    different word before it. Contexts seen once are not written: whoever finds
    the context's own n-gram in the model, but no totals, knows them.
    """
    spark = dealt.sparkSession

    def merge(table: pa.Table) -> pa.Table:
        *columns, counts = _joined(table["grams"], size + 1)
        keys, columns, counts = _added_up(columns, counts.astype(np.int64))
        path = _write(f"{folder}/grams", keys, counts[:, None], whole)
        rows = [("table", table["shard"][0].as_py(), path, None, *_sums(counts))]
        if size > 1:
            kinds = np.stack([counts, counts == 1, counts == 2, counts >= 3], 1).astype(np.int64)
            context, last, kinds = _totals(_key(columns[:-1]), kinds, columns[-2])
            kept = (kinds[:, 0] > 1) | (last == 0) | (size == 2)
            context, kinds = context[kept], kinds[kept]
            if len(context):
                own = _shard([context], context, shards)
                rows += [("context", s, None, pack, *[0] * 6) for s, pack in _dealt([context, *kinds.T], own, shards)]
            lower_keys, lower, lower_counts = _added_up(columns[1:], np.ones(len(counts), np.int64))
            own = _shard(lower, lower_keys, shards)
            rows += [("lower", s, None, pack, *[0] * 6) for s, pack in _dealt([*lower, lower_counts], own, shards)]
        return _rows(rows)

    dealt.groupBy("shard").applyInArrow(merge, _STORED_DDL).write.parquet(f"{folder}/dealt")
    stored = spark.read.schema(_STORED_DDL).parquet(f"{folder}/dealt")
    table = _table(stored.where("kind = 'table'"), shards, 1)
    if size == 1:
        return table, None, None

    def total(found: pa.Table) -> pa.Table:
        context, *kinds = _joined(found["grams"], 5)
        context, _, kinds = _totals(context, np.stack(kinds, 1).astype(np.int64), context)
        several = kinds[:, 0] > 1
        path = _write(f"{folder}/contexts", context[several], kinds[several])
        return _rows([("table", found["shard"][0].as_py(), path, None, int(several.sum()), *[0] * 5)])

    contexts = stored.where("kind = 'context'").groupBy("shard").applyInArrow(total, _STORED_DDL)
    return table, _table(contexts, shards, 4), stored.where("kind = 'lower'").select("shard", "grams")


def _totals(context: np.ndarray, kinds: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each context once, sorted, with its last word and its summed numbers."""
    order = np.argsort(context)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(context[order]) != 0]))
    return context[order[starts]], last[order[starts]], np.add.reduceat(kinds[order], starts)


_STORED_DDL = ("kind string, shard int, path string, grams binary, entries long, total long, "
               "n1 long, n2 long, n3 long, n4 long")
_STORED = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("path", pa.string()), ("grams", pa.binary()),
                     *((n, pa.int64()) for n in ("entries", "total", "n1", "n2", "n3", "n4"))])


def _rows(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_STORED.names, row, strict=True)) for row in rows], _STORED)


def _sums(counts: np.ndarray) -> tuple[int, ...]:
    return len(counts), int(counts.sum()), *(int((counts == k).sum()) for k in (1, 2, 3, 4))


def _table(rows: DataFrame, shards: int, columns: int) -> Table:
    """One row a shard comes to the driver: where its file lies, and its sums."""
    found = {r.shard: r for r in rows.select("shard", "path", "entries", "total", "n1", "n2", "n3", "n4").collect()}
    paths = tuple(found[s].path if s in found else None for s in range(shards))
    before = np.cumsum([0, *(found[s].entries if s in found else 0 for s in range(shards))])[:-1]
    return Table(paths, tuple(before.tolist()), columns, *(sum(row[k] for row in found.values()) for k in range(2, 8)))


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Also for the names that clusters give to S3 (``s3a:``) and to mounted stores (``dbfs:``)."""
    return fs.FileSystem.from_uri(re.sub("^dbfs:/+", "/dbfs/", re.sub("^s3[an]:", "s3:", uri)))


def _delete(folder: str) -> None:
    system, path = _file_system(folder)
    system.delete_dir(path)


def _write(folder: str, keys: np.ndarray, values: np.ndarray, whole: bool = False) -> str:
    """Writes a new file of sorted keys and their values.

    The first bits of a key lead to a short range of entries; the next 32 tell
    those apart (all 64, if ``whole``), so that two n-grams are taken for one with a
    chance of about one in 300 million. Values take a byte each; rows with larger ones are listed apart in full.
    A task that runs twice writes two files; only the one it reports is read.
    """
    system, path = _file_system(folder)
    system.create_dir(path)
    name = uuid.uuid4().hex
    bits = max(0, (len(keys) // 8).bit_length() - 1)
    starts = np.searchsorted(_first_bits(keys, bits), np.arange((1 << bits) + 1, dtype=np.int64))
    large = np.flatnonzero((values >= _LARGE).any(1))
    with system.open_output_stream(f"{path}/{name}") as out:
        for part in (np.array([len(keys), bits, len(large), whole]), starts, large, values[large]):
            out.write(part.astype(np.int64).tobytes())
        out.write(_rest(keys, bits, whole).tobytes())
        out.write(np.minimum(values, _LARGE).astype(np.uint8).tobytes())
    return f"{folder}/{name}"


def _first_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys >> np.uint64(1)) >> np.uint64(63 - bits)).astype(np.int64)


def _rest(keys: np.ndarray, bits: int, whole: bool) -> np.ndarray:
    return keys if whole else ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


@functools.lru_cache(maxsize=1 << 14)
def _mapped(uri: str, columns: int) -> tuple:
    """Memory-maps a table's file; one that is not on a mounted disk is first copied to the worker's own."""
    system, path = _file_system(uri)
    copied = not isinstance(system, fs.LocalFileSystem)
    if copied:
        handle, local = tempfile.mkstemp()
        os.close(handle)
        fs.copy_files(path, local, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        path = local
    data = np.asarray(np.memmap(path, np.uint8, "r"))
    if copied:
        os.unlink(path)  # the mapping keeps its pages until the worker ends
    entries, bits, large, whole = data[:32].view(np.int64).tolist()
    sizes = [32, 8 * ((1 << bits) + 1), 8 * large, 8 * large * columns, (8 if whole else 4) * entries]
    _, starts, places, full, keys, values = np.split(data, np.cumsum(sizes))
    return (bits, bool(whole), starts.view(np.int64), places.view(np.int64), full.view(np.int64).reshape(-1, columns),
            keys.view(np.uint64 if whole else np.uint32), values.reshape(-1, columns))


def _lookup(table: Table, keys: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the table, -1 where it lacks it, and its values, then 0."""
    order, bounds = _by_shard(shard, len(table.paths))
    places, out = np.full(len(keys), -1), np.zeros((len(keys), table.columns), np.int64)
    for s in np.flatnonzero(np.diff(bounds)):
        if table.paths[s] is None:
            continue
        bits, whole, starts, large, full, known, values = _mapped(table.paths[s], table.columns)
        if not len(known):
            continue
        at = order[bounds[s]:bounds[s + 1]]
        first, wanted = _first_bits(keys[at], bits), _rest(keys[at], bits, whole)
        low, end = starts[first], starts[first + 1]
        high = end
        for _ in range(int((end - low).max()).bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (known[np.minimum(middle, len(known) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        hit = (low < end) & (known[np.minimum(low, len(known) - 1)] == wanted)
        at, low = at[hit], low[hit]
        places[at], out[at] = low + table.before[s], values[low]
        listed = np.flatnonzero((values[low] == _LARGE).any(1))
        out[at[listed]] = full[np.searchsorted(large, low[listed])]
    return places, out


def _found(table: Table, columns: list[np.ndarray], context: bool = False) -> np.ndarray:
    """The values of n-grams, or of contexts."""
    keys = _key(columns)
    return _lookup(table, keys, _shard([keys] if context else columns, keys, len(table.paths)))[1]


def _probabilities(model: Model, sequence: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The probability of each token at ``places`` after the tokens before it, all of which are at ``places`` or begin tokens."""
    unigrams = model.grams[0]
    out = np.full(len(places), 1 / (unigrams.entries + 1))
    known = np.full(len(sequence), unigrams.entries > 0)
    for size in range(1, model.order + 1):
        table = model.grams[size - 1]
        discounts = table.discounts()
        columns = [sequence[places - k] for k in range(size - 1, -1, -1)]
        count = _found(table, columns)[:, 0]
        if size == 1:
            total, kinds = table.total, (table.n1, table.n2, table.entries - table.n1 - table.n2)
        else:
            totals = _found(model.contexts[size - 2], columns[:-1], context=True)
            totals[(totals[:, 0] == 0) & known[places - 1]] = 1, 1, 0, 0
            total, *kinds = totals.T
        known[places] = count > 0
        held = sum(d * n for d, n in zip(discounts[1:], kinds, strict=True))
        below = np.maximum(total, 1)
        out = np.where(total > 0, (count - discounts[np.minimum(count, 3)] + held * out) / below, out)
    return out
