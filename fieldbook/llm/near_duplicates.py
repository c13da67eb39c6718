"""Groups of near-duplicate texts by an exact join on the Jaccard similarity of word n-grams.

1. Every text becomes the set of its n-grams. Counting in how many texts each one
   occurs gives one order for all sets, rarest first. N-grams of a single text can't
   be shared, so only texts that have enough others go on; exact copies go on as one.
2. Two similar texts share one of their rarest n-grams. Texts that do are linked,
   and each connected group, cut into parts if it is large, goes to a task.
3. There the ordered sets form a prefix tree. A text walks down the tree: texts with
   a common beginning share the count of what they have in common with it, and a
   branch is left as soon as what remains of either side cannot reach the threshold.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fieldbook.llm.components import connected_components
from fieldbook.llm.words import SPACED, Chunk, chunks, scramble, window_hashes
from fieldbook.session import scratch_path

#: Texts of one group that a task compares at once, at most twice as many.
PART = 4096
#: An n-gram in more than this share of all texts is common.
_COMMON = 1 / 128
_IDENTITY = np.uint64((1 << 57) - 1)
_HIGHEST = np.uint64(63)


def _sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each different n-gram of each text; a shorter text is one n-gram."""
    counts, first = np.diff(chunk.bounds), chunk.bounds[:-1]
    row = chunk.row_of_word()
    whole = np.flatnonzero(row[:max(0, len(row) - size + 1)] == row[size - 1:])
    rows, hashes = [row[whole]], [window_hashes(chunk.hash, size)[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        rows.append(short)
        hashes.append(window_hashes(chunk.hash, length)[first[short]] if len(short) else np.empty(0, np.uint64))
    row, own = np.concatenate(rows), np.concatenate(hashes)
    _, one = np.unique(own ^ scramble(row.astype(np.uint64)), return_index=True)
    one.sort()
    return row[one], own[one]


def _common(texts: DataFrame, size: int) -> np.ndarray:
    """N-grams that stand in a large share of all texts, sorted.

    There are at most 128 times as many as an average text has. Each task reports
    those that are frequent within some megabytes, so none above twice the share
    is missed.
    """
    def frequent(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED):
                own, n = np.unique(_sets(chunk, size)[1], return_counts=True)
                held = n >= max(8, chunk.rows * _COMMON)
                yield pa.RecordBatch.from_arrays([pa.array(own[held].view(np.int64)), pa.array(n[held])], names=["h", "n"])

    counted = texts.mapInArrow(frequent, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(1000, texts.count() * _COMMON)).select("h").toPandas()
    return np.sort(rows["h"].to_numpy(np.int64).view(np.uint64))


def _ordered_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every text with the size of its set; those with enough shared n-grams also with these, in the common order.

    Texts are handled in blocks of some megabytes. A block sends each n-gram to the
    task that counts it, which sends back those that other texts have too. Common
    n-grams are known beforehand and not sent, so no task gets a crowd of them.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(_common(docs.select("text"), size))
    id_type = docs.schema["id"].dataType
    message = StructType().add("target", "long").add("block", "long").add("ids", ArrayType(id_type)).add(
        "sizes", "binary").add("prints", "binary").add("rows", "binary").add("grams", "binary")
    result = StructType().add("id", id_type).add("n_shingles", "long").add("print", "long").add(
        "grams", "binary").add("rarest", ArrayType(StructType.fromDDL("x long")["x"].dataType))
    message_types, result_types = to_arrow_schema(message), to_arrow_schema(result)

    def send(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in chunks(batch.column(1), SPACED):
                block += 1
                row, own = _sets(chunk, size)
                sizes = np.bincount(row, minlength=chunk.rows)
                prints = np.zeros(chunk.rows, np.uint64)
                np.add.at(prints, row, scramble(own ^ np.uint64(size)))
                known = np.zeros(len(own), bool)
                if len(common.value):
                    known = common.value[np.minimum(np.searchsorted(common.value, own), len(common.value) - 1)] == own
                out = [(block % shards, block, batch.column(0).slice(chunk.first, chunk.rows).to_pylist(), sizes.astype(np.int64).tobytes(),
                        prints.tobytes(), row[known].astype(np.uint32).tobytes(), _in_order(own[known], _HIGHEST).tobytes())]
                row, own = row[~known], own[~known]
                target = (own % np.uint64(shards)).astype(np.int32)
                order = np.argsort(target, kind="stable")
                ends = np.searchsorted(target[order], np.arange(shards + 1))
                for t in np.flatnonzero(np.diff(ends)):
                    at = order[ends[t]:ends[t + 1]]
                    out.append((int(t), block, None, None, None, row[at].astype(np.uint32).tobytes(), _packed(own[at])))
                yield _batch(out, message_types)

    def count(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["ids"]))
        sent = table.filter(pa.compute.is_null(table["ids"]))
        if not len(sent):
            return own
        rows = [np.frombuffer(x.as_buffer(), np.uint32) for x in sent["rows"]]
        grams = _unpacked(b"".join(x.as_buffer() for x in sent["grams"]))
        ends = np.cumsum([len(x) for x in rows])
        order = np.argsort(grams)
        ranked = grams[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        n = np.diff(starts, append=len(ranked))
        texts = np.empty(len(grams), np.int64)
        texts[order] = np.repeat(n, n)
        shared = np.flatnonzero(texts > 1)
        grams, row = _in_order(grams[shared], np.log2(texts[shared]).astype(np.uint64)), np.concatenate(rows)[shared]
        cuts = np.searchsorted(shared, np.concatenate([[0], ends]))
        out = [(0, block, None, None, None, row[a:b].tobytes(), grams[a:b].tobytes())
               for block, a, b in zip(sent["block"].to_pylist(), cuts[:-1], cuts[1:], strict=True) if a < b]
        return pa.concat_tables([own.cast(message_types), pa.Table.from_batches([_batch(out, message_types)])])

    def gather(table: pa.Table) -> pa.Table:
        head = table.filter(pa.compute.is_valid(table["ids"])).to_pylist()[0]
        row = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["rows"]])
        grams = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]).astype(np.int64)
        order = np.lexsort((grams, row))
        grams, ends = grams[order], np.searchsorted(row[order], np.arange(len(head["ids"]) + 1))
        sizes, out = np.frombuffer(head["sizes"], np.int64), []
        for i, (id_, n, mark) in enumerate(zip(head["ids"], sizes.tolist(), np.frombuffer(head["prints"], np.int64).tolist(), strict=True)):
            own, least = grams[ends[i]:ends[i + 1]], -(-percent * n // 100)
            enough = n > 0 and len(own) >= least
            rarest = own[:len(own) - least + 1].tolist() if enough else None
            out.append((id_, n, mark, own.tobytes() if enough else None, rarest))
        return pa.Table.from_batches([_batch(out, result_types)])

    path = scratch_path(spark, "shingle-sets")
    sent = docs.select("id", "text").mapInArrow(send, message)
    sent.groupBy("target").applyInArrow(count, message).groupBy("block").applyInArrow(gather, result).write.parquet(path)
    return spark.read.parquet(path)


def _packed(grams: np.ndarray) -> bytes:
    """The lower 7 bytes of each hash, as much as identifies an n-gram."""
    return grams.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // 7, 8), np.uint8)
    grams[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return grams.view(np.uint64).reshape(-1)


def _in_order(grams: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort by rank first."""
    return (rank << np.uint64(57)) | (scramble(grams) & _IDENTITY)


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)


@dataclass
class _Node:
    """A run of n-grams that all texts below share, after those of the nodes above."""

    grams: array
    children: dict[int, _Node] = field(default_factory=dict)
    texts: list[int] = field(default_factory=list)
    least_size: int = 1 << 62
    most_left: int = 0
    group: int | None = None  # a text, if all texts below are linked with it


class PrefixTree:
    """Links similar sets of ordered n-grams; sets must come by increasing size."""

    def __init__(self, percent: int):
        self.percent, self.root, self.sizes, self.parent = percent, _Node(array("q")), [], []

    def find(self, text: int) -> int:
        while self.parent[text] != text:
            self.parent[text] = text = self.parent[self.parent[text]]
        return text

    def add(self, grams: array, size: int) -> list[int]:
        """Adds a set of ``size`` n-grams, of which ``grams`` may be shared; returns texts that link it to their groups.

        Groups that it is linked with already are not compared further.
        """
        text = len(self.sizes)
        self.sizes.append(size)
        self.parent.append(text)
        links = self._similar(text, grams, size)
        self._insert(text, grams, size)
        return links

    def _similar(self, text: int, grams: array, size: int) -> list[int]:
        links, own = [], set(grams)
        stack = [(self.root, 0)]
        while stack:
            node, common = stack.pop()
            if node.group is not None and self.find(node.group) == self.find(text):
                continue
            # Of n-grams in common, similar sets of these sizes have at least this many.
            needed = -(-self.percent * (size + node.least_size) // (100 + self.percent))
            left = len(node.grams) + node.most_left
            for low in range(0, len(node.grams), 32):
                part = node.grams[low:low + 32]
                common += len(own.intersection(part))
                left -= len(part)
                if common + min(left, len(grams) - bisect_right(grams, part[-1])) < needed:
                    break
            else:
                for other in node.texts:
                    if 100 * common >= self.percent * (size + self.sizes[other] - common) and self.find(other) != self.find(text):
                        self.parent[self.find(text)] = self.find(other)
                        links.append(other)
                stack.extend((child, common) for child in node.children.values())
        return links

    def _insert(self, text: int, grams: array, size: int) -> None:
        node, at = self.root, 0
        while True:
            same = 0
            while same < len(node.grams) and at + same < len(grams) and node.grams[same] == grams[at + same]:
                same += 1
            if same < len(node.grams):
                below = _Node(node.grams[same:], node.children, node.texts, node.least_size, node.most_left, node.group)
                node.most_left += len(below.grams)
                node.grams, node.children, node.texts = node.grams[:same], {below.grams[0]: below}, []
            at += same
            alone = node.least_size == 1 << 62
            node.group = text if alone or node.group is not None and self.find(node.group) == self.find(text) else None
            node.least_size, node.most_left = min(node.least_size, size), max(node.most_left, len(grams) - at)
            if at == len(grams):
                node.texts.append(text)
                return
            if grams[at] not in node.children:
                node.children[grams[at]] = _Node(grams[at:], {}, [text], size, 0, text)
                return
            node = node.children[grams[at]]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all groups of similar sets."""
    rare = sets.select("id", F.explode("rarest").alias("gram"))
    shared = rare.groupBy("gram").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = connected_components(rare.join(shared, "gram").select(F.col("id").alias("a"), F.col("least").alias("b")))
    parts = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    # Of a group in several parts, each two parts meet in a task.
    placed = sets.join(near.join(parts, "component"), F.col("id") == F.col("node")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                           "id", "n_shingles", "grams")
    schema = StructType().add("a", sets.schema["id"].dataType).add("b", sets.schema["id"].dataType)
    types = to_arrow_schema(schema)

    def compare(table: pa.Table) -> pa.Table:
        tree, found = PrefixTree(percent), []
        table = table.sort_by([("n_shingles", "ascending"), ("id", "ascending")])
        ids = table["id"].to_pylist()
        for id_, size, grams in zip(ids, table["n_shingles"].to_pylist(), table["grams"], strict=True):
            found += [(id_, ids[other]) for other in tree.add(array("q", grams.as_buffer().to_pybytes()), size)]
        return pa.Table.from_batches([_batch(found, types)])

    return placed.groupBy("component", "low", "high").applyInArrow(compare, schema)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Groups texts that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are lower-cased (A-Z) runs without ASCII white space. A text's set holds its
    different runs of ``words`` words; a shorter text is one run; a null text or one
    without words has none and is linked with nothing. Returns the id, ``n_shingles``
    (the set's size) and ``component_id`` (the smallest id that links lead to).
    Repeated rows are copies of each other. ``docs`` should be a stored table, as its
    rows must come in the same order if a task is run again.
    """
    sets = _ordered_sets(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), words, percent)
    candidates = sets.where("grams is not null").groupBy("print", "n_shingles").agg(
        F.min("id").alias("id"), F.min_by("grams", "id").alias("grams"), F.min_by("rarest", "id").alias("rarest"))
    path = scratch_path(docs.sparkSession, "different-texts")
    candidates.write.parquet(path)
    different = docs.sparkSession.read.parquet(path)
    groups = connected_components(_links(different, percent))
    named = different.select("print", "n_shingles", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("_print"), F.col("n_shingles").alias("_n"), F.coalesce("component", "id").alias("_group"))
    return sets.join(named, (F.col("print") == F.col("_print")) & (F.col("n_shingles") == F.col("_n")), "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("_group", "id").alias("component_id"))
