"""SentencePiece encoding and decoding of merge-type vocabularies.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they would form, and merges the best pair until none is left.  No
piece of such a vocabulary holds a space mark behind another character, which
is checked when it is loaded.  So a batch of texts is encoded by its distinct
words, all of them at once, each with an agenda of its own.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from deliverylake.llm.arrow import slices
from deliverylake.llm.words import spread, units

SPACE = "▁"
#: Characters of a word that is merged together with others; a longer one has a heap for its agenda.
SHORT = 32


class PieceCodec:
    """Encodes and decodes like the sentencepiece library with the same model and an end id."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-self.library.get_score(i), i)))}
        self.bytes = {int(names[i][3:-1], 16): i for i in ids if self.library.is_byte(i)}
        if len(self.bytes) != 256 or any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("a merge-type vocabulary with all bytes and without spaces inside pieces is needed")
        self.end = self.library.eos_id()
        self.numbers = [str(i) for i in ids]
        self.spelled = [""] * len(names)
        for i in plain:
            self.spelled[i] = names[i].replace(SPACE, " ")
        for value, i in self.bytes.items():  # surrogates stand for the bytes of a character until the text is whole
            self.spelled[i] = chr(value) if value < 128 else chr(0xDC00 + value)

        self.by_rank = np.array([*(self.ids[p] for p in self.ranks), -1], np.int64)
        self.symbols = np.full(0x110000, -1, np.int64)  # characters without a piece and of several bytes stay at -1
        self.symbols[:128] = [self.bytes[b] for b in range(128)]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        pairs = sorted((self._pair(self.ids[p[:k]], self.ids[p[k:]]), rank) for p, rank in self.ranks.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.pairs, self.pair_ranks = (np.array(c, np.int64) for c in zip(*pairs))

    @staticmethod
    def _pair(left, right):
        return left * (1 << 32) + right + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair of ids forms, or the number of pieces if it forms none."""
        pair = self._pair(left, right)
        at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.ranks))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one flat array, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        lengths, ids = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)] * len(words)
        for low, high in ((0, 8), (8, 12), (12, 18), (18, SHORT)):
            some = np.flatnonzero((size > low) & (size <= high))
            if len(some):
                symbols, lengths[some] = self._merge_short(np.array([words[k] for k in some]), size[some])
                rest = np.flatnonzero(lengths[some] < 0)
                for k, row, n in zip(some.tolist(), symbols, lengths[some].tolist()):
                    ids[k] = row[:n]
                size[some[rest]] = SHORT + 1
        for k in np.flatnonzero(size > SHORT).tolist():
            ids[k] = np.array(self.merge(words[k]), np.int64)
            lengths[k] = len(ids[k])
        return np.concatenate(ids) if ids else np.zeros(0, np.int64), lengths

    def _merge_short(self, words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at a time; the length is -1 for those with characters that only bytes can spell."""
        letters = words.view(np.uint32).reshape(len(words), -1)
        length = (letters > 0).sum(1)
        symbols = self.symbols[letters]
        odd = ((symbols < 0) & (letters > 0)).any(1) | (length != size)
        symbols[letters == 0] = -1
        none, last = len(self.ranks), symbols.shape[1] - 1
        agenda = self._ranks(symbols[:, :-1], symbols[:, 1:])
        active = np.arange(len(words))
        out = symbols.copy()
        column = np.arange(last)
        while len(active) and last:
            k = agenda.argmin(1)
            row = np.arange(len(k))
            best = agenda[row, k]
            more = best < none
            if not more.all():
                out[active[~more]] = symbols[~more]
                active, symbols, agenda, k, best = active[more], symbols[more], agenda[more], k[more], best[more]
                row = row[:len(k)]
            if not len(active):
                break
            symbols[:, :-1] = np.where(column > k[:, None], symbols[:, 1:], symbols[:, :-1])
            symbols[:, -1] = -1
            symbols[row, k] = self.by_rank[best]
            agenda[:, :-1] = np.where(column[:-1] >= k[:, None], agenda[:, 1:], agenda[:, :-1])
            agenda[:, -1] = none
            right = np.minimum(k, last - 1)
            agenda[row, right] = self._ranks(symbols[row, right], symbols[row, right + 1])
            left = np.maximum(k - 1, 0)
            agenda[row, left] = self._ranks(symbols[row, left], symbols[row, left + 1])
        length = (out >= 0).sum(1)
        length[odd] = -1
        return out, length

    def merge(self, text: str) -> list[int]:
        """Ids of one word of any length and any characters."""
        out: list[int] = []
        for symbol in self._merge_long(list(text)):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.bytes[b] for b in symbol.encode("utf-8"))
        return out

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same merges with the agenda as a heap, whose cost does not grow with the square of the length."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(self.ranks[pair], k, pair) for k in range(n - 1) if (pair := symbols[k] + symbols[k + 1]) in self.ranks]
        heapq.heapify(agenda)
        while agenda:
            _, k, pair = heapq.heappop(agenda)
            right = after[k]
            if not symbols[k] or right >= n or symbols[k] + symbols[right] != pair:
                continue
            symbols[k], symbols[right] = pair, ""
            after[k] = following = after[right]
            if following < n:
                before[following] = k
                if (wider := pair + symbols[following]) in self.ranks:
                    heapq.heappush(agenda, (self.ranks[wider], k, wider))
            if (left := before[k]) >= 0 and (wider := symbols[left] + pair) in self.ranks:
                heapq.heappush(agenda, (self.ranks[wider], left, wider))
        return [s for s in symbols if s]

    def encode_all(self, texts: pa.Array) -> Iterator[list[int]]:
        """The ids of each text, the end id included; null counts as empty.

        The library encodes every distinct word too, and must agree.
        """
        found = units(texts)
        flat, lengths = self.encode_words([SPACE + w for w in found.words])
        expected = self.library.encode(found.words, num_threads=1)
        if not np.array_equal(flat, np.fromiter(chain.from_iterable(expected), np.int64)):
            raise ValueError("the sentencepiece library encodes some words otherwise")
        ids = flat[spread(lengths, found.places)]
        ends = np.concatenate(([0], np.cumsum(lengths[found.places])))[np.concatenate(([0], np.cumsum(found.counts)))]
        # a text's own word marks join with those that stand for spaces, so words can't be encoded one by one
        marked = pc.fill_null(pc.match_substring(texts, SPACE), False).to_numpy(zero_copy_only=False)
        for k, plain in enumerate((found.plain & ~marked).tolist()):
            if plain:
                own = ids[ends[k]:ends[k + 1]].tolist()
            else:
                text = texts[k].as_py()
                own = self.merge_text(text) if text else []
            own.append(self.end)
            yield own

    def merge_text(self, text: str) -> list[int]:
        """Ids of a text with several spaces in a row or at an end, which stay in front of their word."""
        marked = SPACE + text.replace(" ", SPACE)
        return [i for word in re.findall(f"{SPACE}+[^{SPACE}]+|{SPACE}+$", marked) for i in self.merge(word)]

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids in UTF-8, without the space that encoding puts in front."""
        text = "".join(map(self.spelled.__getitem__, ids))
        return text.removeprefix(" ").encode("utf-8", "surrogateescape")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A tokenizer's file, read by the driver; it has a fixed size and travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``documents(doc_id, text)``.

    Texts are encoded whole, with an end id; a null text counts as empty and is
    the end id alone.  The first digest is of the decimal ids joined by one
    space, the second of the text that the ids decode to.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches, "text", 8 << 20):
            count, encoded, decoded = [], [], []
            for ids in codec.encode_all(batch.column("text")):
                count.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(codec.numbers.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(count, pa.int64()), pa.array(encoded), pa.array(decoded)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
