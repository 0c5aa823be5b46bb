"""Removal of passages that an earlier document already holds.

A window is a number of consecutive words.  Neighbouring windows whose smallest
group of words is the same form a run, filed under that group's hash; equal
windows are always filed under the same hash.  A count-min sketch of these
hashes never counts too low, so runs that it counts once hold nothing repeated.
Only the other runs are compared exactly: whole runs first, and the windows of
one document for every distinct run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deliverylake.llm.arrow import slices
from deliverylake.llm.words import mix, spans, words
from deliverylake.session import materialize

#: Words of a window, and of the groups within it.
WINDOW, GROUP = 50, 16
#: Rows of the sketch, and counters a row has for each document.  Every task holds one bit a counter, so a row has
#: at most MOST counters (64 MB); with more documents than that allows for, more runs are compared exactly.
ROWS, PER_DOCUMENT, MOST = 2, 256, 1 << 29
BLOCK = 1 << 15


class Runs(NamedTuple):
    """Text and first word of each run, its number of windows, its key and hash, and the hashes of all windows in turn."""

    rows: np.ndarray
    begin: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray


def find_runs(texts: pa.Array, window: int = WINDOW, group: int = GROUP) -> Runs:
    """The runs of windows in each text; words are compared as they are written."""
    found = words(texts, lower=False)
    n = len(found.hashes)
    if n < window:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, *[none.astype(np.uint64)] * 3)
    span, place = spans(found.hashes), np.arange(n)
    least = span(place[:n - group + 1], place[:n - group + 1] + group)
    width, reach = 1, window - group + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n - window + 1], least[reach - width:])
    at = np.flatnonzero(found.rows[:n - window + 1] == found.rows[window - 1:])
    keys = least[at]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(at), 1), bool), (np.diff(at) != 1) | (keys[1:] != keys[:-1]))))
    begin, sizes = at[first], np.diff(np.append(first, len(at)))
    rows = found.rows[begin]
    starts = np.searchsorted(found.rows, np.arange(len(texts)))
    return Runs(rows, begin - starts[rows], sizes, keys[first], span(begin, begin + sizes - 1 + window), span(at, at + window))


def _cells(keys: np.ndarray, width: int) -> np.ndarray:
    """The counter of each key in every row of the sketch."""
    return np.stack([(mix(keys + np.uint64(row + 1)) % np.uint64(width)).astype(np.int64) + row * width for row in range(ROWS)])


def sketch_repeats(documents: DataFrame, width: int) -> np.ndarray:
    """One bit for each counter of the sketch: whether it counts two documents or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = find_runs(batch.column("text"))
            order = np.lexsort((found.rows, found.keys))
            keys, rows = found.keys[order], found.rows[order]
            once = np.concatenate((np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])))
            cells, n = np.unique(_cells(keys[once], width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    counts = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    blocks = (counts.where("n >= 2").groupBy(F.floor(F.col("cell") / BLOCK).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("cell") % BLOCK).alias("bits")).toArrow())
    bits = np.zeros((-(-ROWS * width // BLOCK), BLOCK // 8), np.uint8)
    if blocks.num_rows:
        bits[blocks.column("block").to_numpy()] = np.stack([np.frombuffer(b, np.uint8) for b in blocks.column("bits").to_pylist()])
    return bits.reshape(-1)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``documents(doc_id, text)``.

    A word goes if it lies in a window of 50 words that also starts in a document
    with a smaller id.  What is left is joined by single spaces.  Windows are
    those of the given texts, not of what is left of them.  A null text has no
    words.  Rows that share an id take nothing from each other, and a row
    without an id neither loses words nor takes any.
    """
    width = 1 << min(documents.count() * PER_DOCUMENT, MOST - 1).bit_length()
    repeats = documents.sparkSession.sparkContext.broadcast(sketch_repeats(documents, width))  # at most ROWS * MOST bits

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            found = find_runs(batch.column("text"))
            cells = _cells(found.keys, width)
            again = (repeats.value[cells >> 3] >> (cells & 7) & 1).all(0)
            parts = [pa.array(c[again]) for c in (found.begin, found.sizes, found.keys.view(np.int64), found.hashes.view(np.int64))]
            ends = pa.array(np.append(0, np.cumsum(np.bincount(found.rows[again], minlength=batch.num_rows))), pa.int32())
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, ["begin", "n", "key", "hash"]))
            of_runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.sizes[again])), pa.int32()), pa.array(found.windows[np.repeat(again, found.sizes)].view(np.int64)))
            split = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array([len(w) for w in split], pa.int64()), pa.array([b" ".join(w).decode() for w in split], pa.string()),
                                              runs, pa.ListArray.from_arrays(ends, of_runs)], ["doc_id", "n_words", "text", "runs", "windows"])

    looked = documents.select("doc_id", "text").mapInArrow(look, "doc_id long, n_words long, text string, runs array<struct<begin: long, n: long, key: long, hash: long>>, windows array<array<long>>")
    looked = materialize(looked.withColumn("row", F.monotonically_increasing_id()))
    gaps = covered_windows(looked.where("doc_id is not null"))
    suspect = F.size("runs") > 0
    cut = looked.where(suspect).select("row", "doc_id", "n_words", "text").join(gaps, "row", "left").drop("row").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")
    return looked.where(~suspect).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "text").unionByName(cut)


def covered_windows(looked: DataFrame) -> DataFrame:
    """``(row, gaps)``: begin and number of consecutive windows in each row that also occur under a smaller id.

    The first document of a run stands for all that hold the same run.  Its
    windows are compared one by one only if other runs have the same key.
    """
    runs = looked.select("row", "doc_id", F.posexplode("runs").alias("at", "run")).select("row", "doc_id", "at", "run.*")
    first = runs.groupBy("key", "hash").agg(F.min("doc_id").alias("first"))
    others = first.groupBy("key").agg((F.count("*") > 1).alias("others"))
    runs = materialize(runs.join(first.join(others, "key"), ["key", "hash"]).where("others or doc_id > first"))

    asked = runs.where("doc_id = first").groupBy("row").agg(F.collect_list(F.struct("at", "begin", "key")).alias("asked"))
    of_run = F.transform("asked", lambda run: F.struct(run["begin"].alias("begin"), run["key"].alias("key"), F.get("windows", run["at"]).alias("windows")))
    windows = (looked.select("row", "doc_id", "windows").join(asked, "row").select("row", "doc_id", F.inline(of_run))
               .select("row", "doc_id", "key", "begin", F.posexplode("windows").alias("at", "window")))
    earliest = windows.groupBy("key", "window").agg(F.min("doc_id").alias("earliest"))
    single = windows.join(earliest, ["key", "window"]).where("doc_id > earliest").select("row", (F.col("begin") + F.col("at")).alias("begin"), F.lit(1).cast("long").alias("n"))
    whole = runs.where("doc_id > first").select("row", "begin", "n")
    return whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("begin", "n")).alias("gaps"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the covered windows out of each text."""
    for batch in slices(batches, "text", 4 << 20):
        removed, texts = [], []
        for text, gaps in zip(batch.column("text").to_pylist(), batch.column("gaps").to_pylist()):
            split = np.array(text.split(" "), object)
            step = np.zeros(len(split) + 1, np.int64)
            for gap in gaps or ():
                step[gap["begin"]] += 1
                step[gap["begin"] + gap["n"] - 1 + WINDOW] -= 1
            left = np.cumsum(step[:-1]) == 0
            removed.append(len(split) - int(left.sum()))
            texts.append(" ".join(split[left]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])
