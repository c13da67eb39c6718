"""Operators on whole texts against plain versions of the same rules."""

import collections
import itertools
import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldbook.llm import mixing, ngram_model, phrase_index, quality, queries, token_counts
from fieldbook.llm.near_duplicates import near_duplicate_groups
from fieldbook.llm.words import SPACED, chunks
from tests.llm.made_up import alphanumeric, documents, lower, spaced, texts


@pytest.fixture(scope="module")
def found():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, found, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    documents(spark, found).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicate_groups(docs, found):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := spaced(t)) else set() for t in found]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: group.index(g) for g in group}
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), smallest[group[i]]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(sets) - 10


def test_near_duplicates_of_a_large_group_in_parts(docs, found, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    monkeypatch.setattr("fieldbook.llm.near_duplicates.PART", 2)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == whole


def test_no_documents(docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert mixing.words_taken(mixing.mix(none)).count() == 0
    assert phrase_index.search(phrase_index.build_index(none), none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert ngram_model.score(none, ngram_model.train(none)).count() == 0


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
def test_phrases(spark, docs, found, query_bytes):
    items = [(1, " ".join(spaced(found[8])[:30])), (2, "ONE"), (3, None), (4, "..."), (5, found[10]), (6, found[-1]), (7, "never seen")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.search(phrase_index.build_index(docs), table, query_bytes=query_bytes)
    got = {r.id: (r.n_words, r.hit, set(r["items"])) for r in got.withColumn("hit", phrase_index.words_hit(F.col("spans"))).collect()}
    windows = collections.defaultdict(set)
    for item, text in items:
        own = alphanumeric(text)
        for i in range(len(own) - min(13, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 13])].add(item)
    for i, text in enumerate(found):
        own, hit, seen = alphanumeric(text), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    seen |= of
        assert got[i] == (len(own), len(hit), seen)


def test_copies_of_one_item_are_searched_in_several_turns(spark, monkeypatch):
    searched, prepared = [], phrase_index._prepared
    monkeypatch.setattr(phrase_index, "_prepared", lambda rows, window: searched.append(len(rows)) or prepared(rows, window))
    docs = spark.createDataFrame([(1, "x one two three y"), (2, "two one")], "doc_id long, text string")
    items = spark.createDataFrame([(i % 60, "one two three") for i in range(120)], "item_id long, text string")
    rows = phrase_index.search(phrase_index.build_index(docs), items, query_bytes=250).collect()
    assert {r.id: sorted(r["items"]) for r in rows} == {1: list(range(60)), 2: []}
    assert sum(searched) == 60 and max(searched) <= 30


def test_a_file_that_was_delivered_twice_counts_twice(spark, tmp_path):
    """Both copies make up index blocks of their own, however many turns the search takes."""
    for _ in range(2):
        spark.createDataFrame([(1, "x one two three y"), (2, "four")], "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path))
    index = phrase_index.build_index(spark.read.parquet(str(tmp_path)))
    items = spark.createDataFrame([(i, "one two three") for i in range(60)], "item_id long, text string")
    for query_bytes in (1 << 20, 250):
        rows = phrase_index.search(index, items, query_bytes=query_bytes).collect()
        assert sorted((r.id, len(r["items"])) for r in rows) == [(1, 60), (1, 60), (2, 0), (2, 0)]


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "x c b a y"), (2, "a " + "z " * 9 + "b c"), (3, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    rows = phrase_index.search(phrase_index.build_index(docs), items, slack=3).collect()
    assert {r.id: (r["items"], r.near_items) for r in rows} == {1: ([], [1]), 2: ([], []), 3: ([], [])}


def test_language_model(spark, docs, found):
    model = ngram_model.train(docs)
    counts = collections.Counter(w for t in found for w in [*spaced(t), None])
    total = sum(counts.values())
    assert (model.words.total, model.words.entries) == (total, len(counts))
    rows = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    for i, text in enumerate(found):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*spaced(text), None])
        assert rows[i].n_tokens == rows[i].n_known == len(spaced(text)) + 1
        assert rows[i].base_score == pytest.approx(base)


def test_document_scores_look_back_two_words(spark, tmp_path):
    """After "q" alone, "r" and "t" are equally likely; the word before "q" tells which follows."""
    rows = [(i, text) for i, text in enumerate(["p q r", "s q t"] * 40 + ["p q t", "s q r"] * 10)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    by = collections.defaultdict(set)
    for r in queries.language_model_scores(spark, str(tmp_path)).collect():
        by[rows[r.doc_id][1]].add(r.score)
    assert min(by["p q r"]) > max(by["p q t"]) + 0.3 and min(by["s q t"]) > max(by["s q r"]) + 0.3


@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities_add_up(spark, order):
    """After any context, the words of the vocabulary, the end and one unknown word share probability 1."""
    known = ["a b a c", "b a b b", "c a b d e", "a a", "d", "", None]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in known], "text string"), order)
    chunk = next(chunks(pa.array(["a b c d e Z"]), SPACED))
    words = np.append(chunk.hash, ngram_model._END)
    runs = [[ngram_model._BEGIN] * 2 + [*context, word] for context in itertools.product(chunk.hash[:3], repeat=2) for word in words]
    places = np.flatnonzero(np.arange(5 * len(runs)) % 5 > 1)
    numbers, _ = ngram_model._numbered(model.words, np.array(runs, np.uint64).reshape(-1), places)
    p = ngram_model._probabilities(model, numbers, places)
    assert p[2::3].reshape(-1, len(words)).sum(1) == pytest.approx(1)


def plain_kneser_ney(texts, order):
    """The same model in dictionaries: returns a function from a context and a word to a probability."""
    grams = {order: collections.Counter()}
    for text in texts:
        tokens = ["<"] * (order - 1) + spaced(text) + [">"]
        grams[order].update(tuple(tokens[i:i + order]) for i in range(len(tokens) - order + 1))
    for size in range(order - 1, 0, -1):
        grams[size] = collections.Counter(gram[1:] for gram in grams[size + 1])
    discounts = {}
    for size, counts in grams.items():
        n1, n2, n3, n4 = (sum(c == k for c in counts.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        discounts[size] = [0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(raw, 1))]
    after = {size: collections.defaultdict(list) for size in grams}
    for size, counts in grams.items():
        for gram, count in counts.items():
            after[size][gram[:-1]].append(count)

    def probability(context, word, size=order):
        if size == 0:
            return 1 / (len(grams[1]) + 1)
        below = probability(context[1:], word, size - 1)
        seen = after[size].get(context)
        if not seen:
            return below
        take = lambda count: discounts[size][min(count, 3)]
        count = grams[size][*context, word]
        return (count - take(count) + sum(map(take, seen)) * below) / sum(seen)
    return probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model(spark, docs, found, order, monkeypatch):
    """Also for unseen texts, and with counts that are too large for a byte of a stored table."""
    probability = plain_kneser_ney(found, order)
    unseen = ["one river the w of", "straw straw mill", None, "a b d", "a b c a b c"] + found[8:30:3]
    rows = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string")
    wanted = []
    for text in unseen:
        tokens = ["<"] * (order - 1) + spaced(text) + [">"]
        wanted.append(sum(math.log10(probability(tuple(tokens[i:i + order - 1]), tokens[i + order - 1]))
                          for i in range(len(tokens) - order + 1)))
    for large in (255, 3):
        monkeypatch.setattr(ngram_model, "_LARGE", large)
        scores = {r.doc_id: r.score for r in ngram_model.score(rows, ngram_model.train(docs, order)).collect()}
        assert [scores[i] for i in range(len(unseen))] == pytest.approx(wanted)


def test_counts_of_any_size(tmp_path):
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << 64, 500, dtype=np.uint64))
    values = np.arange(500)[:, None] << 30
    table = ngram_model.Table((ngram_model._write(str(tmp_path), keys, values),), (0,), 1, 500, 0, 0, 0, 0, 0)
    places, found = ngram_model._lookup(table, np.append(keys, keys[:9] + np.uint64(1 << 40)), np.zeros(509, np.int32))
    assert places.tolist() == [*range(500), *[-1] * 9]
    assert found[:, 0].tolist() == [*values[:, 0].tolist(), *[0] * 9]


def test_mix(docs, found):
    mixed = mixing.mix(docs, block_words=16, shard_blocks=50)
    rows = mixing.words_taken(mixed).collect()
    assert len(rows) == len(found)
    by = collections.defaultdict(list)
    for r in rows:
        assert r.size == len(spaced(found[r.doc_id])) and r.taken <= 2 * r.size
        by[r.source].append(r)
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    again = {(r.doc_id, r.taken) for r in mixing.words_taken(mixing.mix(docs, block_words=16, shard_blocks=50)).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}
    blocks = collections.Counter()
    for r in mixing.block_texts(docs, mixed).collect():
        assert r.text in found[r.doc_id]
        blocks[r.shard, r.slot, r.source] += len(spaced(r.text))
    assert max(blocks.values()) == 16 and sum(blocks.values()) == sum(r.taken for r in rows)


def test_mix_of_rows_with_null_and_repeated_ids(spark):
    ids = [None] * 5 + [7] * 5 + [8]
    own = {f"w{i}x{k}": (doc_id, i) for i, doc_id in enumerate(ids) for k in range(40 * i + 3)}
    rows = [(doc_id, " ".join(w for w, at in own.items() if at[1] == i), "a") for i, doc_id in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    taken = collections.Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        assert {own[w][0] for w in r.text.split()} == {r.doc_id}
        taken.update(r.text.split())
    assert set(taken) == set(own) and max(taken.values()) == 2 and sum(taken.values()) == round(1.5 * len(own))


def test_shares_stop_at_twice_a_source():
    shares = mixing.share_out({"a": 10, "b": 1000, None: 1000}, weights=(5, 2, 1))
    assert [s.source for s in shares] == ["a", "b", None]
    assert [s.target for s in shares] == pytest.approx([20, 2995 * 2 / 3, 2995 / 3])


def test_token_counts(spark, docs, found, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    letters = sorted({c for t in found for c in lower(t).lower()} - set(" \n\t")) + ["c</w>"]
    made = Tokenizer(models.BPE({c: i for i, c in enumerate([*letters, "th", "the"])}, [("t", "h"), ("th", "e")]))
    made.normalizer, made.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(json.loads(made.to_str())))
    expected = {i: (len((t or "").encode()), n := len(made.encode(t or "").ids), n > 100) for i, t in enumerate(found)}
    for frequent in (0, 3, 1000):
        rows = token_counts.count_tokens(docs, str(path), 100, frequent_words=frequent).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == expected


def test_quality(spark, docs, found):
    """Held-out accuracy on made-up labels: loud texts are poor."""
    loud = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).where("doc_id > 7")
    rows = quality.score_quality(loud, labels.where("doc_id % 2 = 0")).collect()
    held = [r for r in rows if r.doc_id > 7 and r.doc_id % 2]
    assert len(rows) == len(found) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in held]) > 0.95
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
