"""What each stage of the corpus pipeline keeps, drops and changes, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture
def kept(spark, tmp_path):
    def run(stage, texts, **tables):
        """Ids and texts that are left of (id, text) rows."""
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)
    return run


def rows(texts):
    return sorted(((i, t, None if t is None else len(t)) for i, t in texts), key=str)


def test_benchmark_texts_go_even_without_an_id(kept, words):
    item = words(20)
    clean = [(1, words(40)), (None, words(40)), (None, None), (2, ""), (3, item + " " + words(500)), (42, None)]
    dirty = [(4, "x " + item), (None, item + " y"), (None, item + " y")]
    assert kept(corpus_pipeline.drop_benchmark_texts, clean + dirty, benchmark=([(1, item)], "item_id long, text string")) == rows(clean)


def test_one_of_each_group_of_near_duplicates_stays(kept, words):
    text = words(200)
    others = [(9, words(50)), (None, words(50)), (10, "one two"), (11, None), (12, "")]
    assert kept(corpus_pipeline.drop_near_duplicates, [(5, text), (3, text + " end"), (7, "start " + text), *others]) == rows([(3, text + " end"), *others])


def test_poor_texts_go(kept, words):
    """Poor texts are those that shout; a third has no label."""
    texts = [(i, words(30).upper() + "!!!" if i % 2 else words(30)) for i in range(600)] + [(None, words(30)), (None, words(30).upper() + "!!!")]
    labels = [(i, (i + 1) % 2) for i in range(400)]
    left = kept(corpus_pipeline.drop_poor_texts, texts, labels=(labels, "doc_id long, quality int"))
    assert left == rows([*texts[:600:2], texts[600]])


def test_secrets_are_masked(kept):
    texts = [(1, "my password=hunter2222 now"), (None, "plain"), (2, None), (3, "")]
    assert kept(corpus_pipeline.mask_secrets, texts) == rows([(1, "my [secret] now"), *texts[1:]])


def test_the_whole_pipeline(spark, tmp_path, words):
    item, text = words(20), words(100)
    texts = [(1, text), (2, text), (3, item), (4, words(50) + " token=abcdef123"), *((i, words(60)) for i in range(5, 30))]
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= {1, *range(4, 30)} and len({r.doc_id for r in mixed}) > 20
    assert not any("token=" in r.text for r in mixed)
