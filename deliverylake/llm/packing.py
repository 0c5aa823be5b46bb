"""Packing of tokenised documents into sequences of fixed length, by exact complements and best fit.

How full sequences get depends only on how many pieces there are of each
length, a table of at most as many rows as a sequence has tokens.  The driver
plans on that table; the plan says which ranks among the pieces of one length
go where, and the pieces find their places without meeting in one task.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, functions as F

from deliverylake.llm.arrow import slices
from deliverylake.llm.words import spread, units
from deliverylake.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blocks that the pieces are dealt into to be ranked, each by one task.
BLOCKS = 1024
END = 2


def pack_documents(documents: DataFrame, ranks: bytes, length: int = 1024, id_type: str = "long", tokenizer: bytes | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: a place for every piece of every text.

    ``documents`` has ``doc_id`` and ``text``; ``ranks`` is a byte-level
    vocabulary.  ``tokenizer``, its description in JSON, names the added tokens,
    strings that have one id wherever they stand in a text; without it there are
    none.  A text's ids are followed by an end id; a null text counts as empty
    and is the end id alone.
    Documents longer than a sequence are cut into full sequences and a shorter
    first piece; no other document is cut.  Rows that repeat an id are packed
    each for itself.
    """
    pieces = materialize(documents.select("doc_id", "text").mapInArrow(
        _cutter(ranks, length, tokenizer), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"))
    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(BLOCKS)).cast("int")
    pieces = pieces.withColumn("block", block)
    counts = np.zeros((BLOCKS, length + 1), np.int64)
    for row in pieces.groupBy("block", "length").count().toLocalIterator():
        counts[row.block, row.length] = row["count"]
    plan = Places(plan_sequences(dict(enumerate(counts.sum(0).tolist())), length))
    first = np.cumsum(counts, axis=0) - counts
    return (pieces.repartition("block").sortWithinPartitions("block", "doc_id", "piece", "ids_crc32")
            .mapInArrow(_placer(plan, first), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many sequences are filled so), for pieces counted by length.

    From the longest piece down, the room it leaves is looked up among single
    lengths and the sums of pairs and triples that are still available, and as
    many sequences as the counts allow are filled exactly.  The rest goes where
    it leaves the least room.
    """
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] += n
    plan = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in range(length - 1, 0, -1):
        while left[size]:
            left[size] -= 1
            others = _complement(left, length - size)
            left[size] += 1
            if others is None:
                break
            whole = (size, *others)
            need = np.bincount(whole, minlength=length + 1)
            used = np.flatnonzero(need)
            times = int((left[used] // need[used]).min())
            left[used] -= times * need[used]
            plan.append((whole, times))
    rooms = np.zeros(length + 1, bool)
    for size in range(length - 1, 0, -1):
        n = int(left[size])
        while n:
            enough = np.flatnonzero(rooms[size:])
            if not len(enough):
                fit = length // size
                for times, held in ((n // fit, fit), (1, n % fit)):
                    if times and held:
                        open_bins[length - size * held].append(((size,) * held, times))
                        rooms[length - size * held] = True
                break
            room = size + int(enough[0])
            pieces, times = open_bins[room].pop()
            fit = min(n, times)
            if times > fit:
                open_bins[room].append((pieces, times - fit))
            rooms[room] = bool(open_bins[room])
            open_bins[room - size].append(((*pieces, size), fit))
            rooms[room - size] = True
            n -= fit
    return plan + [b for bins in open_bins.values() for b in bins]


def _complement(left: np.ndarray, room: int) -> tuple[int, ...] | None:
    """One, two or three available lengths, long ones first, that fill ``room`` exactly."""
    if left[room]:
        return (room,)
    pair = _pair(left, room)
    if pair:
        return pair
    for longest in np.flatnonzero(left[:room])[::-1].tolist():
        if 3 * longest < room:
            break
        left[longest] -= 1
        pair = _pair(left, room - longest)
        left[longest] += 1
        if pair:
            return (longest, *pair)
    return None


def _pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    a = np.arange((room + 1) // 2, room)
    b = room - a
    fits = np.flatnonzero((left[a] > 0) & (left[b] > (a == b)))
    return (int(a[fits[-1]]), int(b[fits[-1]])) if len(fits) else None


class Places:
    """The plan by length: from which rank on pieces go to which sequence and offset."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        slots, taken, sequence = [], defaultdict(int), 0
        for pieces, times in plan:
            offset = 0
            for size in pieces:
                slots.append((size, taken[size], sequence, offset))
                taken[size] += times
                offset += size
            sequence += times
        slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
        self.sequences = sequence
        self.first, self.sequence, self.offset = slots[:, 0] * (1 << 48) + slots[:, 1], slots[:, 2], slots[:, 3]

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = size * (1 << 48) + rank
        at = np.searchsorted(self.first, key, "right") - 1
        return self.sequence[at] + key - self.first[at], self.offset[at]


def _placer(plan: Places, first: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            size, block = batch.column("length").to_numpy(), batch.column("block").to_numpy()
            rank = np.zeros(len(size), np.int64)
            for b in np.unique(block).tolist():
                own = np.flatnonzero(block == b)
                next_rank = seen.setdefault(b, first[b].copy())
                order = own[np.argsort(size[own], kind="stable")]
                sizes = size[order]
                rank[order] = next_rank[sizes] + np.arange(len(order)) - np.searchsorted(sizes, sizes)
                next_rank += np.bincount(sizes, minlength=len(next_rank))
            sequence, offset = plan.find(size, rank)
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


class ByteCodec:
    """Ids of texts in a byte-level vocabulary, found by their distinct words."""

    def __init__(self, ranks: bytes, tokenizer: bytes | None = None):
        self.added = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]} if tokenizer else {}
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.spaced = np.zeros(max(table.values()) + 1, bool)
        self.spaced[[rank for word, rank in table.items() if word[:1] == b" "]] = True

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; null counts as empty.

        Every word brings its leading space along, so the words of a batch can
        be encoded in one go: a word starts at each id that starts with a
        space.  Texts with spaces next to other white space, or with added
        tokens, are encoded whole.
        """
        special = np.zeros(len(texts), bool)
        for token in self.added:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        found = units(texts)
        blank = np.array([w[0].isspace() or w[-1].isspace() for w in found.words], bool)
        flat = np.array(self.encoding.encode_ordinary("".join(" " + w for w in found.words if not (w[0].isspace() or w[-1].isspace()))), np.uint32)
        lengths = np.zeros(len(found.words), np.int64)
        starts = np.flatnonzero(self.spaced[flat])
        lengths[~blank] = np.diff(np.append(starts, len(flat)))
        ends = np.concatenate(([0], np.cumsum(found.counts)))
        size = np.concatenate(([0], np.cumsum(lengths[found.places])))
        ids = flat[spread(lengths, found.places)]
        odd = np.concatenate(([0], np.cumsum(blank[found.places])))
        for k, plain in enumerate(found.plain.tolist()):
            a, b = ends[k], ends[k + 1]
            if plain and odd[a] == odd[b] and not special[k]:
                head = self.encoding.encode_ordinary(found.words[found.places[a]])
                yield np.concatenate((np.array(head, np.uint32), ids[size[a + 1]:size[b]]))
            else:
                yield np.array(self._encode(texts[k].as_py() or "", special[k]), np.uint32)

    def _encode(self, text: str, special: bool) -> list[int]:
        if not special:
            return self.encoding.encode_ordinary(text)
        return [i for part in self.cut.split(text) for i in ([self.added[part]] if part in self.added else self.encoding.encode_ordinary(part))]


@lru_cache(maxsize=1)
def _codec(ranks: bytes, tokenizer: bytes | None) -> ByteCodec:
    return ByteCodec(ranks, tokenizer)


def _cutter(ranks: bytes, length: int, tokenizer: bytes | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, tokenizer)
        for batch in slices(batches, "text"):
            row, piece, start, size, crc = [], [], [], [], []
            for k, ids in enumerate(codec.encode_all(batch.column("text"))):
                ids = np.append(ids, np.uint32(END)).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                if len(ids) < length:
                    cuts = [0, len(ids)]
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(k)
                    piece.append(p)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, size, crc))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run
