"""Mixes sources of documents to target weights, as blocks of words dealt to output shards.

Each source's documents, in a pseudorandom order, are packed into blocks of a
fixed number of words. Each output shard draws how many blocks of each source it
gets from a multinomial distribution over what the sources still have to give.
The n-th slot that a source fills takes the block that a pseudorandom
permutation of the source's block numbers has at n, so every block is used once
before any is used again. Slots and blocks meet in a join on source and number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbook.llm.words import SPACED, chunks
from fieldbook.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose places are summed up in one task.
_PACKED = 20_000


@dataclass(frozen=True)
class SourceShare:
    """A source: its words, the words that the mix takes of it, and its number in the order of sources."""

    source: str | None
    number: int
    size: int
    target: float


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
              most: float = 2.0) -> list[SourceShare]:
    """Shares ``total_share`` of all words among the sources by weight.

    Sources in order of name, null last, take the weights in turn. None gives
    more than ``most`` times its words; what is above goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = total_share * sum(sizes.values()), set(names), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most * sizes[s]}
        if not full:
            target |= {s: each * weight[s] for s in open_}
            break
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return [SourceShare(s, i, sizes[s], float(target[s])) for i, s in enumerate(names)]


@dataclass(frozen=True)
class Rotation:
    """A source's slots: ``slots`` in all, the last one cut to ``last_words``.

    Slot n takes block (factor * n + shift) mod ``blocks``: a permutation, as the
    factor shares no divisor with the number of blocks.
    """

    blocks: int
    factor: int
    shift: int
    slots: int
    last_words: int

    @staticmethod
    def of(share: SourceShare, block_words: int, seed: int) -> Rotation:
        blocks, take = -(-share.size // block_words), round(share.target)
        if not blocks or not take:
            return Rotation(max(blocks, 1), 1, 0, 0, 0)
        random = np.random.default_rng([seed, share.number])
        factor = next(int(f) for f in iter(lambda: random.integers(1, 1 << 20), None) if math.gcd(int(f), blocks) == 1)
        shift = int(random.integers(blocks))
        rounds, rest = divmod(take, share.size)
        if not rest:
            rounds, rest = rounds - 1, share.size
        short = share.size - (blocks - 1) * block_words
        short_at = pow(factor, -1, blocks) * (blocks - 1 - shift) % blocks if blocks > 1 else 0
        missing = block_words - short
        used = -(-rest // block_words)
        if used > short_at:
            used = max(short_at + 1, -(-(rest + missing) // block_words))
        before = (used - 1) * block_words - missing * (used - 1 > short_at)
        return Rotation(blocks, factor, shift, rounds * blocks + used, rest - before)


def draw_shards(slots: list[int], shard_blocks: int, seed: int) -> np.ndarray:
    """How many slots each source fills in each output shard: multinomial over what the sources have left."""
    left = np.array(slots, np.int64)
    random, rows = np.random.default_rng(seed), []
    while left.sum():
        row = np.zeros_like(left)
        while (wanted := min(shard_blocks, int(left.sum() + row.sum())) - row.sum()) > 0:
            drawn = np.minimum(random.multinomial(wanted, left / left.sum()), left)
            row, left = row + drawn, left - drawn
        rows.append(row)
    return np.array(rows, np.int64).reshape(len(rows), len(left))


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, key, source, source_size, target, size, number, place of every row.
    ``pieces``: shard, slot, number, place, doc_id, first_word, n_words of all that the mix takes."""

    documents: DataFrame
    pieces: DataFrame


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0,
        block_words: int = 256, shard_blocks: int = 16_384, seed: int = 7, id_column: str = "doc_id",
        text_column: str = "text", source_column: str = "source", key_column: str | None = None) -> Mix:
    """Plans which words of which documents each output shard takes; see :func:`share_out` for the targets.

    Words are runs without ASCII white space; a null or empty text has none and
    is never taken. A null source is a source. Repeated rows count as documents of
    their own. The same input gives the same mix. There are at most about 10,000
    output shards; they grow beyond ``shard_blocks`` blocks for that. ``key_column``
    is what :func:`block_texts` finds a row's text by, the id if it isn't given.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "source-mix")
    docs.select(
        F.col(id_column).alias("doc_id"), F.col(key_column or id_column).alias("key"), F.col(source_column).alias("source"),
        F.xxhash64(text_column).alias("_content"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    shares = share_out({row.source: row["size"] for row in totals}, weights, total_share, most)
    rotations = [Rotation.of(share, block_words, seed) for share in shares]
    rows = [(s.source, s.number, s.size, s.target, r.blocks, r.factor, r.shift, r.slots, r.last_words)
            for s, r in zip(shares, rotations, strict=True)]
    sources = spark.createDataFrame(
        rows, f"source {sized.schema['source'].dataType.simpleString()}, number int, source_size long, target double, "
              "blocks long, factor long, shift long, slots long, last_words long")

    groups = sum(row.n for row in totals) // _PACKED + 1
    known = sized.withColumnRenamed("source", "_source").join(
        F.broadcast(sources.select("source", "number", "source_size", "target")), F.col("_source").eqNullSafe(F.col("source")))
    placed = _placed(known.drop("_source"), groups, seed)
    placed.write.parquet(f"{folder}/places")
    placed = spark.read.parquet(f"{folder}/places")

    total = sum(r.slots for r in rotations)
    drawn = draw_shards([r.slots for r in rotations], max(shard_blocks, total // 10_000), seed)
    starts = np.cumsum(drawn, axis=0) - drawn
    lots = [(int(k), int(n), int(starts[k, n]), int(drawn[k, n])) for k, n in np.argwhere(drawn)]
    return Mix(placed, _pieces(placed, spark.createDataFrame(lots, "shard int, number int, start long, n long"),
                               sources, block_words))


def _placed(sized: DataFrame, groups: int, seed: int) -> DataFrame:
    """Adds ``place``, the words of the same source before each document, in pseudorandom order.

    It is summed up within groups of some thousand documents and over the groups,
    so that no task holds a whole source.
    """
    rows = sized.withColumn("_order", F.xxhash64("doc_id", "_content", F.lit(seed))).withColumn("_group", F.pmod("_order", F.lit(groups)))
    within = Window.partitionBy("number", "_group").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("number").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("number", "_group").agg(F.sum("size").alias("_sum")).select(
        "number", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    rows = rows.withColumn("_within", F.sum("size").over(within) - F.col("size"))
    return rows.join(starts, ["number", "_group"]).withColumn("place", F.col("_start") + F.col("_within")).drop(
        "_content", "_order", "_group", "_start", "_within")


def _pieces(placed: DataFrame, lots: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    length = F.lit(block_words)
    last = F.expr(f"(place + size - 1) div {block_words}")
    blocks = placed.where("size > 0").select(
        "number", "place", "size", "doc_id", F.explode(F.sequence(F.expr(f"place div {block_words}"), last)).alias("block"))
    blocks = blocks.withColumn("first_word", F.greatest(F.lit(0), F.col("block") * length - F.col("place"))).withColumn(
        "offset", F.greatest(F.lit(0), F.col("place") - F.col("block") * length)).withColumn(
        "n_words", F.least(F.col("size") - F.col("first_word"), length - F.col("offset")))
    slots = lots.repartition("shard", "number").join(F.broadcast(sources.drop("source")), "number").select(
        "number", "shard", "blocks", "factor", "shift", "slots", "last_words",
        F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("slot"))
    slots = slots.select(
        "number", "shard", "slot", F.expr("(factor * (slot % blocks) + shift) % blocks").alias("block"),
        F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(length).alias("words"))
    taken = F.least("n_words", F.col("words") - F.col("offset"))
    return slots.join(blocks, ["number", "block"]).where(taken > 0).select(
        "shard", "slot", "number", "place", "doc_id", "first_word", taken.alias("n_words"), "offset")


def words_taken(mixed: Mix) -> DataFrame:
    """Each document with the number of its words in the mix, repeats counted, as ``taken``."""
    taken = mixed.pieces.groupBy("number", "place").agg(F.sum("n_words").alias("taken"))
    return mixed.documents.join(taken, ["number", "place"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def block_texts(docs: DataFrame, mixed: Mix, id_column: str = "doc_id", text_column: str = "text",
                key_column: str | None = None) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``source``, ``doc_id``, ``part`` and ``text`` of every piece taken.

    A block is a shard's rows with one source and slot, in order of ``part``. Each
    piece keeps its words' own white space. ``key_column`` is the one given to
    :func:`mix`; its values must be stored, unique and not null. Without it, that
    holds for the ids.
    """
    pieces = mixed.pieces.groupBy("number", "place").agg(F.collect_list(
        F.struct("shard", "slot", F.col("offset").alias("part"), "first_word", "n_words")).alias("pieces"))
    named = mixed.documents.where("size > 0").join(pieces, ["number", "place"]).select("key", "source", "pieces")
    texts = named.join(docs.select(
        F.col(key_column or id_column).alias("key"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "key")

    def cut(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text"), SPACED):
                rows = []
                for i, (doc_id, source, wanted) in enumerate(zip(*(
                        batch.column(n).slice(chunk.first, chunk.rows).to_pylist() for n in ("doc_id", "source", "pieces")),
                        strict=True)):
                    for p in wanted:
                        first = chunk.bounds[i] + p["first_word"]
                        text = chunk.data[chunk.start[first]:chunk.end[first + p["n_words"] - 1]].tobytes().decode()
                        rows.append((p["shard"], p["slot"], source, doc_id, p["part"], text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(column), field.type) for column, field in zip(zip(*rows, strict=True), types, strict=True)],
                    schema=types) if rows else pa.RecordBatch.from_pylist([], types)

    schema = StructType.fromDDL("shard int, slot long").add(texts.schema["source"]).add(texts.schema["doc_id"]).add(
        "part", "long").add("text", "string")
    types = to_arrow_schema(schema)
    return texts.select("doc_id", "source", "pieces", "text").mapInArrow(cut, schema)
