"""Manifests against a plain tree that is built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fieldbook.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level):
    """The root of some leaves, and each one's siblings from the leaf up."""
    at, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 16 * 16:][:16]
            proofs[i].append((place % 16, run[:place % 16] + run[place % 16 + 1:]))
            at[i] = place // 16
        level = [digest(level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def leaf(*values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    """With blocks of one level, most rounds take place between blocks, some of which lack partners."""
    monkeypatch.setattr(merkle, "_LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "c": 301, "é": 40, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i * 100 + len(source or ""), source, None if i % 7 == 0 else f"tëxt {i}", f"k{i}")
            for source, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, node string").repartition(7)
    got = merkle.manifest(docs, ("doc_id", "text"), keep=("node",)).withColumn("back", merkle.folded(F.col("leaf"), F.col("proof"))).collect()

    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r[0], r[2]) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in groups}
    root, above = plain_tree([trees[s][0] for s in groups])
    expected = []
    for place, source in enumerate(groups):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        for row, proof in zip(own, trees[source][1], strict=True):
            expected.append((row[0], row[3], leaf(row[0], row[2]), trees[source][0], root, proof + above[place], root))
    assert sorted(map(str, expected)) == sorted(str((*r[:5], [(s.place, s.siblings) for s in r.proof], r.back)) for r in got)


def test_a_changed_leaf_leads_elsewhere(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("x").alias("source"), F.col("id").cast("string").alias("text"))
    other = docs.withColumn("other", merkle.leaf(F.col("doc_id"), F.lit("changed")))
    got = merkle.manifest(other, ("doc_id", "text"), keep=("other",))
    assert got.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None), (3, "a", "x"), (3, "a", "x"), (3, "a", "y")],
                                 "doc_id long, source string, text string")
    got = merkle.manifest(docs, ("doc_id", "source", "text")).withColumn("back", merkle.folded(F.col("leaf"), F.col("proof")))
    assert got.count() == 5 and got.where("back = root").count() == 5 and got.select("root").distinct().count() == 1
    assert merkle.manifest(docs.limit(0), ("doc_id", "text")).count() == 0
    alone = merkle.manifest(docs.where("text = 'y'"), ("text",)).first()
    assert alone.leaf == alone.subroot == alone.root == leaf("y") and alone.proof == []
