"""Token counts of documents with a two-tier lookup and no shuffle of words.

The tokenizers served here never join text across white space, so a document's
count is the sum over its white-space separated words. Most words of a corpus
are a few frequent ones: their lengths in tokens sit in a small sorted table
that every task gets. Other words are encoded by the tokenizer once per worker
process and remembered there.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.batches import measure_texts
from fieldbook.llm.words import SPACED_EXACT, Chunk, chunks

#: Words in the table that is sent to every task, and the longest of them in bytes: 5 MB at most.
FREQUENT_WORDS = 1 << 16
_LONGEST = 64
#: Words a worker remembers before it starts afresh.
_REMEMBERED = 1 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``max_tokens``.

    ``tokenizer_file``: the JSON file of a `tokenizers` tokenizer that splits at
    white space; only the calling process reads it. No begin or end tokens are
    added. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows each get
    a result; extra columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    known = spark.sparkContext.broadcast(_frequent(docs, definition, text_column, frequent_words))
    shared = spark.sparkContext.broadcast(definition)

    def measure(chunk: Chunk):
        hashes, lengths = known.value
        tokens = np.zeros(len(chunk.hash), np.int64)
        missed = np.arange(len(chunk.hash))
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, chunk.hash), len(hashes) - 1)
            hit = hashes[at] == chunk.hash
            tokens[hit] = lengths[at[hit]]
            missed = np.flatnonzero(~hit)
        tokens[missed] = _remembered(chunk, missed, shared.value)
        sums = np.concatenate([[0], np.cumsum(tokens)])
        total = sums[chunk.bounds[1:]] - sums[chunk.bounds[:-1]]
        return np.diff(chunk.offsets), total, total > max_tokens

    return measure_texts(docs, id_column, text_column, SPACED_EXACT,
                         "n_bytes long, n_tokens long, over_limit boolean", measure)


def _frequent(docs: DataFrame, definition: str, text_column: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and token counts of the corpus's most frequent words.

    Each task reports the words that recur within some megabytes of its texts,
    at most an eighth of them, so what is added up stays far below the corpus.
    """
    def recurring(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0), SPACED_EXACT):
                _, first, count = np.unique(chunk.hash, return_index=True, return_counts=True)
                chosen = (count >= 8) & (chunk.end[first] - chunk.start[first] <= _LONGEST)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.word(i).decode() for i in first[chosen]], pa.string()), pa.array(count[chosen])],
                    names=["word", "n"])

    counted = docs.select(text_column).mapInArrow(recurring, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [row.word for row in counted.orderBy(F.desc("n"), "word").limit(limit).select("word").collect()]
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.uint8)
    hashes = np.concatenate([chunk.hash for chunk in chunks(pa.array(words), SPACED_EXACT)])
    lengths = np.array(_encoded_lengths(_tokenizer(definition), words), np.uint8)
    order = np.argsort(hashes)
    return hashes[order], lengths[order]


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(tokenizer, words: list[str]) -> list[int]:
    return [len(found) for low in range(0, len(words), 4096)
            for found in tokenizer.encode_batch_fast(words[low:low + 4096], add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def _memory(definition: str) -> tuple:
    """This worker's tokenizer and the lengths it has found so far, by word hash."""
    return _tokenizer(definition), {}


def _remembered(chunk: Chunk, places: np.ndarray, definition: str) -> np.ndarray:
    """Token counts of the words at ``places``; each different new word is encoded once."""
    tokenizer, lengths = _memory(definition)
    hashes, first, inverse = np.unique(chunk.hash[places], return_index=True, return_inverse=True)
    keys = hashes.tolist()
    new = [i for i, key in enumerate(keys) if key not in lengths]
    if len(lengths) + len(new) > _REMEMBERED:
        lengths.clear()
        new = range(len(keys))
    found = _encoded_lengths(tokenizer, [chunk.word(places[first[i]]).decode() for i in new])
    lengths.update(zip((keys[i] for i in new), found, strict=True))
    return np.fromiter(map(lengths.__getitem__, keys), np.int64, len(keys))[inverse]
