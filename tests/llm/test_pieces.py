"""Sentencepiece ids against the library itself."""

import os
import random

import pytest

from fieldbook.llm import pieces
from tests.llm.made_up import documents, texts

#: Characters that the vocabulary joins, escapes, lacks or treats in a way of their own.
AWKWARD = " ab▁\r\n\tée;(){}\x00　😀執thein  ﻿"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model_file):
    with open(model_file, "rb") as file:
        return pieces.Codec(file.read())


def test_ids_equal_those_of_the_library(codec):
    rng = random.Random(5)
    found = ["".join(rng.choices(AWKWARD, k=rng.randrange(300 if i % 20 == 0 else 30))) for i in range(3000)]
    found += ["", " ", "x" * 3000, "執" * 500, " " * 1000]
    ids, bounds = codec.encode(found)
    own = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert own == codec.library.encode(found, add_eos=True)
    assert [codec.decode(i) for i in own] == codec.library.decode(own) and codec.agrees


def test_words_are_forgotten_when_there_are_too_many(codec, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED", 3)
    for text in ("one two three four five", "one six", "two one"):
        assert codec.encode([text])[0].tolist() == codec.library.encode(text, add_eos=True)


def test_documents_with_odd_rows(spark, model_file, codec, monkeypatch):
    found = texts(n=20)
    rows = pieces.encode_texts(documents(spark, found), model_file).collect()
    expected = codec.library.encode([t or "" for t in found], add_eos=True)
    assert {r.doc_id: (r.ids, r.decoded, r.differs) for r in rows} == {
        i: (ids, codec.library.decode(ids), False) for i, ids in enumerate(expected)}
    assert pieces.encode_texts(documents(spark, found).limit(0), model_file).count() == 0


def test_the_library_has_the_last_word(codec):
    wrong, bounds = codec.encode(["a b", "c"])
    wrong = wrong.copy()
    wrong[0] += 1
    ids, bounds, decoded, differs = pieces.compared(codec, ["a b", "c"], wrong, bounds, ["a b", "c"])
    assert ids.tolist() == sum(codec.library.encode(["a b", "c"], add_eos=True), [])
    assert differs.tolist() == [True, False] and decoded == ["a b", "c"]
