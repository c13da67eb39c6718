"""Vectorised word splitting and hashing over Arrow batches of texts.

Words are found on the UTF-8 bytes with numpy, a few nanoseconds a byte and no
Python object per word. A word's 64-bit hash is the sum of one random number
per (position, byte); equal words have equal hashes and different words differ
but for a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; temporary arrays are a small multiple of it.
CHUNK_BYTES = 4 << 20
_PIECE = 1 << 19
_POSITIONS = 64

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_ALNUM = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | _UPPER
          | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))


class Splitter:
    """What counts as a word, and whether A-Z equals a-z."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        self.word_bytes = word_bytes
        self.fold_case = fold_case
        table = np.random.Generator(np.random.PCG64(20240607)).integers(
            0, 1 << 64, (_POSITIONS, 256), dtype=np.uint64)
        if fold_case:
            table[:, _UPPER] = table[:, 0x61:0x7B]
        table[:, ~word_bytes] = 0
        self.table = table.reshape(-1)


#: Runs of anything but ASCII white space; of ASCII letters, digits and all of non-ASCII.
SPACED = Splitter(~_SPACE)
SPACED_EXACT = Splitter(~_SPACE, fold_case=False)
ALPHANUMERIC = Splitter(_ALNUM)


class Chunk(NamedTuple):
    """Words of some consecutive rows of a batch.

    ``first`` and ``rows``: the rows' place in the batch. ``data``, ``offsets``:
    the texts' bytes and bounds. ``start``, ``end``: each word's bytes.
    ``hash``: its hash. ``bounds``: row i has words bounds[i] to bounds[i + 1].
    """

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its row bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw, offsets


def chunks(column: pa.Array, splitter: Splitter, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Splits every text of a column into words, some megabytes at a time."""
    raw, offsets = text_bytes(column)
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(count, max(first + 1, last))
        bounds = offsets[first:last + 1] - offsets[first]
        yield _split(first, raw[offsets[first]:offsets[last]], bounds, splitter)
        first = last


def _split(first: int, data: np.ndarray, offsets: np.ndarray, splitter: Splitter) -> Chunk:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = splitter.word_bytes[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Chunk(first, len(offsets) - 1, data, offsets, start, end,
                 _hashes(data, start, end, splitter), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, splitter: Splitter) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + _PIECE, "right")))
        begin, stop = start[low], end[high - 1]
        own = start[low:high] - begin
        place = np.arange(stop - begin, dtype=np.int32)
        place -= np.repeat(own.astype(np.int32), np.diff(own, append=stop - begin))
        np.minimum(place, _POSITIONS - 1, out=place)
        place <<= 8
        place |= data[begin:stop]
        out[low:high] = np.add.reduceat(splitter.table[place], own)
        low = high
    for i in np.flatnonzero(end - start > _POSITIONS):
        word = data[start[i]:end[i]].tobytes()
        out[i] = xxhash.xxh3_64_intdigest(word.lower() if splitter.fold_case else word)
    return out


def multipliers(size: int) -> np.ndarray:
    """Odd factors that tell the places in a run of ``size`` words apart."""
    return np.random.Generator(np.random.PCG64(size)).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; the caller drops runs across texts."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(multipliers(size)):
        out += hashes[k:k + count] * factor
    return scramble(out)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
