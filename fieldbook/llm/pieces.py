"""SentencePiece encoding and decoding with merge-type vocabularies.

A merge-type vocabulary ranks its pieces. A text starts as single characters; an
agenda holds all adjacent symbols whose union is a piece, best score first and
leftmost among equals, and the top pair is merged until the agenda is empty.

No piece of these vocabularies goes on after a word has ended, so words are
encoded one by one, and each worker remembers those that it has seen. The words that
are new in an Arrow batch are compared with what the sentencepiece library makes of
them, both ways.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.llm.words import text_bytes

#: Stands for a blank inside pieces.
_BLANK = "▁"
#: Takes the place of a word at the end of each text; no word is empty.
_END = ""
#: The rank of a pair that is no piece.
_NEVER = 1 << 30
#: Words a worker remembers before it starts afresh.
_REMEMBERED = 1 << 19
#: Characters up to which a word counts as short.
_SHORT = 64
#: Bytes of text that are encoded and compared at once; a longer text is on its own.
_SLICE_BYTES = 1 << 19


class Codec:
    """A merge-type vocabulary with byte pieces, read from a sentencepiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        size = range(library.get_piece_size())
        names = library.id_to_piece(list(size))
        hidden = {i for i in size if library.is_control(i) or library.is_unknown(i)}
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = hidden | set(self.byte_ids)
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        # Equal scores share a rank, so that the leftmost pair comes first.
        scores = {name: -library.get_score(i) for name, i in self.ids.items() if len(name) > 1}
        places = {score: place for place, score in enumerate(sorted(set(scores.values())))}
        self.ranks = {name: places[score] for name, score in scores.items()}
        if not all(map(library.is_byte, self.byte_ids)) or any(_BLANK in name.lstrip(_BLANK) for name in self.ranks):
            raise ValueError("the vocabulary needs a piece for every byte, and pieces that end with their word")
        # Line ends and tabs that no piece joins to anything cut words too.
        cuts = "".join(c for c in "\n\t" if not any(c in name for name in self.ranks))
        self.words = re.compile(f"{_BLANK}*[^{_BLANK}{cuts}]+|{_BLANK}+" + (f"|[{cuts}]" if cuts else ""))
        self._forget()
        self.surfaces = [b"" if i in hidden else name.replace(_BLANK, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self.opens_with_blank = library.normalize("a").startswith(_BLANK)
        self.agrees = True
        self.characters = {name for name in self.ids if len(name) == 1}
        self.id_of_code = np.zeros(0x110000, np.int32)
        self.id_of_code[[ord(c) for c in self.characters]] = [self.ids[c] for c in self.characters]
        table = sorted((self.ids[name[:i]] << 32 | self.ids[name[i:]], rank, self.ids[name]) for name, rank in self.ranks.items()
                       for i in range(1, len(name)) if name[:i] in self.ids and name[i:] in self.ids)
        self.pairs, self.pair_ranks, self.unions = np.array(table, np.int64).T.copy()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the end id, and the bounds between texts."""
        words = [self.words.findall(self.library.normalize(text)) for text in texts]
        self._learn(words)
        counts = np.array([len(own) for own in words]) + 1
        closed = chain.from_iterable(chain(own, (_END,)) for own in words)
        number = np.fromiter(map(self.known.__getitem__, closed), np.int64, counts.sum())
        sizes = np.diff(self.bounds)[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(self.bounds[number] - ends[:-1], sizes)
        return self.flat[place], ends[np.concatenate([[0], np.cumsum(counts)])]

    def _forget(self) -> None:
        """``known``: the number of each word; word n has the ids ``flat[bounds[n]:bounds[n + 1]]``."""
        self.known, self.flat, self.bounds = {_END: 0}, np.array([self.library.eos_id()], np.int32), np.array([0, 1])

    def _learn(self, texts: list[list[str]]) -> None:
        """Encodes the words that are new in these texts and compares them with the library, all at once."""
        if len(self.known) > _REMEMBERED or len(self.flat) > 8 * _REMEMBERED:
            self._forget()
        new = sorted(set(chain.from_iterable(texts)).difference(self.known), key=self._is_odd)
        if not new:
            return
        odd = next((i for i, word in enumerate(new) if self._is_odd(word)), len(new))
        flat, sizes = self._merge_together(new[:odd]) if odd else (np.empty(0, np.int32), np.empty(0, np.int64))
        alone = [self._merge_alone(word) for word in new[odd:]]
        flat = np.concatenate([flat, np.fromiter(chain.from_iterable(alone), np.int32)])
        sizes = np.concatenate([sizes, np.array([len(ids) for ids in alone], np.int64)])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.flat = np.concatenate([self.flat, flat])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self._compare(new, flat, sizes)

    def _compare(self, words: list[str], flat: np.ndarray, sizes: np.ndarray) -> None:
        # A line end keeps each word apart from the one before.
        expected = self.library.encode("\n" + "\n".join(words), num_threads=1)
        split = self._merge_alone("\n")
        places = np.repeat(np.cumsum(sizes) - sizes, len(split))
        own = np.insert(flat, places, np.tile(split, len(words))).tolist()
        own = [*(self._merge_alone(_BLANK) if self.opens_with_blank else []), *own]
        self.agrees &= own == expected and self.decode(own) == self.library.decode(expected)

    def _is_odd(self, word: str) -> bool:
        """Whether a word is long or holds characters that are no pieces, so that it is merged on its own."""
        return len(word) > _SHORT or not self.characters.issuperset(word)

    def _merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and their numbers; each round merges the top pair of every word's agenda."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, word = self.id_of_code[codes], np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        rank, union = self._pairs(symbols[:-1], symbols[1:])
        rank, union = np.append(np.where(word[:-1] == word[1:], rank, _NEVER), _NEVER), np.append(union, 0)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), starts)
            going = best >> 32 < _NEVER
            if not going.all():
                keep = np.repeat(going, np.diff(starts, append=len(word)))
                done.append((word[~keep], symbols[~keep]))
                best = (np.cumsum(keep) - 1)[best[going] & 0xFFFFFFFF]
                symbols, word, rank, union = symbols[keep], word[keep], rank[keep], union[keep]
            else:
                best = best & 0xFFFFFFFF
            symbols[best] = union[best]
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            best = (np.cumsum(keep) - 1)[best]
            symbols, word = symbols[keep], word[keep]
            rank, union = rank[keep], union[keep]
            for left in (best[best > 0] - 1, best):
                right = np.minimum(left + 1, len(word) - 1)
                own, joined = self._pairs(symbols[left], symbols[right])
                rank[left] = np.where((word[left] == word[right]) & (left < right), own, _NEVER)
                union[left] = joined
        word, symbols = (np.concatenate(part) for part in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the id of the union of each two symbols; ``_NEVER`` where it is no piece."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NEVER), self.unions[at]

    def _merge_alone(self, word: str) -> list[int]:
        """The ids of one word of any length; its agenda is a heap, where pairs that have changed since are passed over."""
        symbols, ranks = list(word), self.ranks
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(word) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < len(word):
                before[right] = left
                if (joined := pair + symbols[right]) in ranks:
                    heapq.heappush(agenda, (ranks[joined], left, joined))
            if (first := before[left]) >= 0 and (joined := symbols[first] + pair) in ranks:
                heapq.heappush(agenda, (ranks[joined], first, joined))
        out = []
        for symbol in filter(None, symbols):
            own = self.ids.get(symbol)
            out += [own] if own is not None else [self.byte_ids[byte] for byte in symbol.encode()]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; control ids have none, and bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.opens_with_blank and text.startswith(" ") else text


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of consecutive parts of a text column; null counts as empty."""
    _, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + _SLICE_BYTES, "right")) - 1)
        yield low, [text or "" for text in column.slice(low, high - low).to_pylist()]
        low = high


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids`` of every whole text, ``decoded``: the text that they stand for, and ``differs``.

    ``model_file``: a sentencepiece model of merge type; only the calling process
    reads it. An end id closes each text; a null text counts as empty and has the end
    id alone. Once the sentencepiece library has read a word in another way, whole
    texts are compared with it; where it gives other ids or another text, these are
    returned and ``differs`` is true. Repeated rows each get a result; other columns
    are ignored, whatever their names.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(id_column, F.col(text_column).alias("_text"))
    fields = StructType([chosen.schema[0], *StructType.fromDDL("ids array<int>, decoded string, differs boolean").fields])

    def run(batches):
        codec = _codec(model.value)
        for batch in batches:
            for low, texts in _slices(batch.column(1)):
                ids, bounds = codec.encode(texts)
                decoded = [codec.decode(ids[a:b].tolist()) for a, b in pairwise(bounds)]
                differs = np.zeros(len(texts), bool)
                if not codec.agrees:
                    ids, bounds, decoded, differs = compared(codec, texts, ids, bounds, decoded)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(texts)), lists, pa.array(decoded, pa.string()), pa.array(differs)], names=fields.names)

    return chosen.mapInArrow(run, fields)


def compared(codec: Codec, texts: list[str], ids: np.ndarray, bounds: np.ndarray, decoded: list[str]) -> tuple:
    """Results of whole texts by the library, and where ours differ."""
    expected = codec.library.encode(texts, add_eos=True, num_threads=1)
    back = codec.library.decode(expected, num_threads=1)
    own = [ids[a:b].tolist() for a, b in pairwise(bounds)]
    differs = np.array([a != b or c != d for a, b, c, d in zip(own, expected, decoded, back, strict=True)])
    return np.array(sum(expected, []), np.int32), np.cumsum([0, *map(len, expected)]), back, differs
