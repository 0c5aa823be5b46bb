"""A hidden Markov language model over word classes, with exact text likelihoods.

A text is a sequence of words and an end.  Latent states emit classes of words
(words that begin and end alike), and a class emits its words by their corpus
counts.  States are trained by Baum-Welch: every partition sums its expected
counts, Spark adds them up.  The first rounds take one share of the texts each
and keep a fading memory of the shares before, so states form in a single pass;
the last rounds take all texts.  Classes are bounded in number; the word counts
are not, and stay in a table that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.llm.arrow import slices
from deliverylake.llm.words import words
from deliverylake.session import materialize

#: Latent states; word classes, besides that of the end.
STATES, CLASSES = 8, 8192
#: Words whose counts every task holds, at most; the counts of the others are joined.
COMMON = 1_000_000
#: Tokens that are trained on as one sequence.
LANE = 128
#: Equal shares of the training texts that the first rounds see one after another; rounds over all of them.
SHARES, ROUNDS = 24, 2
END_WORD = -1


class Model(NamedTuple):
    start: np.ndarray
    share: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def classed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their classes and each text's number of tokens, with an end behind every text."""
    found = words(texts, shapes=(3, 2))
    counts = np.bincount(found.rows, minlength=len(texts))
    ends = np.cumsum(counts)
    word = np.insert(found.hashes.view(np.int64), ends, END_WORD)
    group = np.insert((found.shapes % np.uint64(CLASSES)).astype(np.int64), ends, CLASSES)
    return word, group, counts + 1


def first_model(counts: np.ndarray, seed: int = 1) -> Model:
    """States that differ from the class counts at random."""
    random = np.random.default_rng(seed)
    emit = (counts[:, None] + 0.5) * random.uniform(0.5, 1.5, (CLASSES + 1, STATES))
    even = np.full(STATES, 1 / STATES)
    return Model(even, even, 0.5 * np.eye(STATES) + 0.5 / STATES, emit / emit.sum(0))


def expected_counts(model: Model, group: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (class by state) of some texts, by the scaled forward-backward recursion."""
    offset = np.cumsum(lengths) - lengths
    lanes = -(-lengths // LANE)
    text = np.repeat(np.arange(len(lengths)), lanes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begin = offset[text] + place * LANE
    size = np.minimum(LANE, (offset + lengths)[text] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size, first = begin[order], size[order], place[order] == 0
    steps = int(size[0]) if len(size) else 0
    active = [int(np.searchsorted(-size, -t, "left")) for t in range(steps)]
    alpha, emitted, scale = [], [], []
    for t, n in enumerate(active):
        e = model.emit[group[begin[:n] + t]]
        a = np.where(first[:, None], model.start, model.share) * e if t == 0 else (alpha[-1][:n] @ model.move) * e
        s = a.sum(1, keepdims=True)
        alpha.append(a / s)
        emitted.append(e)
        scale.append(s)
    starts, moves = np.zeros(STATES), np.zeros((STATES, STATES))
    emits = np.zeros((CLASSES + 1, STATES))
    beta = np.ones((0, STATES))
    tokens, weights = [], []
    for t in range(steps - 1, -1, -1):
        n = active[t]
        back = np.ones((n, STATES))
        if len(beta):
            ahead = emitted[t + 1] * beta / scale[t + 1]
            moves += alpha[t][:len(ahead)].T @ ahead
            back[:len(ahead)] = ahead @ model.move.T
        beta = back
        tokens.append(group[begin[:n] + t])
        weights.append(alpha[t] * beta)
    if steps:
        starts = weights[-1][first].sum(0)
        tokens, weights = np.concatenate(tokens), np.concatenate(weights)
        for s in range(STATES):
            emits[:, s] = np.bincount(tokens, weights[:, s], CLASSES + 1)
    return starts, moves * model.move, emits


def improved(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, counts: np.ndarray) -> Model:
    """The model that the expected counts make likeliest, with a little of the class counts in every state."""
    prior = (counts + 0.5) / (counts + 0.5).sum()
    emits = emits + 20 * prior[:, None]
    return Model((starts + 1) / (starts + 1).sum(), emits.sum(0) / emits.sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))


def log_likelihoods(model: Model, group: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The natural logarithm of each text's probability as a sequence of classes, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    total = np.zeros(len(size))
    active = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), "left")
    state = np.broadcast_to(model.start, (len(size), STATES))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[group[begin[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(size))
    out[order] = total
    return out


def score_texts(documents: DataFrame, learned: Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``documents(doc_id, text)``.

    Rows where ``learned`` holds train the model; all are scored whole.  Tokens
    are words in lower case (A-Z) and one end; a null text is the end alone.
    ``base_score`` adds up smoothed log10 frequencies of the tokens; ``score``
    is the model's log10 probability, in which a class keeps as much room for
    words it has not seen as the frequencies do.  ``n_known`` counts the tokens
    that occur in the training texts.  Without training texts every count is 0.
    """
    docs = documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = materialize(docs.where("learned").mapInArrow(_word_counts, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n")))
    by_class = np.zeros((CLASSES + 1, 2))
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        by_class[r["class"]] = r.n, r.words
    tokens, distinct = by_class.sum(0)
    model = _train(docs.where("learned"), by_class[:, 0])

    size = F.floor(8 * F.log2("n")).cast("int")
    at_least, common = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        if common + r["count"] > COMMON:
            break
        at_least, common = r["size"], common + r["count"]
    held = counts.where(size >= at_least).select("word", "n").toArrow() if at_least is not None else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    word, n = (held.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(word)
    shared = documents.sparkSession.sparkContext.broadcast((model, by_class, word[order], n[order]))

    row = docs.withColumn("row", F.monotonically_increasing_id())
    parts = materialize(row.select("row", "doc_id", "text", "learned").mapInArrow(
        _scorer(shared), "row long, doc_id long, learned boolean, word long, times long, known long, counted double, score double"))
    rare = (parts.where("word is not null").join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")))
    whole = parts.where("word is null").join(rare, "row", "left").withColumn("counted", F.col("counted") + F.coalesce("rest", F.lit(0.0)))
    return whole.select("doc_id", (~F.col("learned")).alias("held_out"), F.col("times").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                        F.lit(int(tokens)).cast("long").alias("train_tokens"),
                        (F.col("counted") - F.col("times") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
                        (F.col("counted") + F.col("score")).alias("score"))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 6 << 20):
        word, group, _ = classed(batch.column("text"))
        word, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(group[first].astype(np.int32)), pa.array(n)], ["word", "class", "n"])


def _train(docs: DataFrame, counts: np.ndarray) -> Model:
    # Texts are cut into words once.  In order of their shares, those of one share lie together in each file.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int").alias("share")
    coded = materialize(docs.select(share, "text").mapInArrow(_class_codes, "share int, codes binary").sortWithinPartitions("share"))
    model, kept = first_model(counts), None
    for i in range(SHARES):
        found = _summed_counts(coded.where(F.col("share") == i), model)
        kept = found if kept is None else kept + (i + 1) ** -0.6 * (found - kept)
        model = improved(*_parted(SHARES * kept), counts)
    for _ in range(ROUNDS):
        model = improved(*_parted(_summed_counts(coded, model)), counts)
    return model


def _class_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of each text's tokens, two bytes each."""
    for batch in slices(batches, "text"):
        _, group, lengths = classed(batch.column("text"))
        ends = pa.array(np.concatenate(([0], 2 * np.cumsum(lengths))).astype(np.int32))
        codes = pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends.buffers()[1], pa.py_buffer(group.astype("<i2"))])
        yield pa.RecordBatch.from_arrays([batch.column("share"), codes], ["share", "codes"])


def _summed_counts(coded: DataFrame, model: Model) -> np.ndarray:
    """The expected counts of all texts in ``coded``: a row for each class, then for each state moved from, then the starts."""
    total = np.zeros((CLASSES + 2 + STATES, STATES))
    sums = [F.sum(F.col("n")[s]).alias(f"s{s}") for s in range(STATES)]
    for r in coded.select("codes").mapInArrow(_expecter(model), "line int, n array<double>").groupBy("line").agg(*sums).collect():
        total[r.line] = r[1:]
    return total


def _parted(total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return total[-1], total[CLASSES + 1:-1], total[:CLASSES + 1]


def _expecter(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 2 + STATES, STATES))
        for batch in slices(batches, "codes", 1 << 19):
            codes = batch.column("codes")
            lengths = pc.binary_length(codes).to_numpy().astype(np.int64) // 2
            group = np.frombuffer(b"".join(codes.to_pylist()), "<i2").astype(np.int64)
            starts, moves, emits = expected_counts(model, group, lengths)
            total += np.concatenate((emits, moves, starts[None]))
        lines = np.flatnonzero(total.any(1))
        flat = pa.FixedSizeListArray.from_arrays(pa.array(total[lines].ravel()), STATES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(lines.astype(np.int32)), flat], ["line", "n"])

    return run


def _scorer(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, by_class, known, counts = shared.value
        room = np.log10(by_class[:, 0] + 0.5 * (by_class[:, 1] + 1))
        names = ["row", "doc_id", "learned", "word", "times", "known", "counted", "score"]
        for batch in slices(batches, "text", 6 << 20):
            word, group, lengths = classed(batch.column("text"))
            text = np.repeat(np.arange(len(lengths)), lengths)
            at = np.searchsorted(known, word).clip(max=max(len(known) - 1, 0))
            common = known[at] == word if len(known) else np.zeros(len(word), bool)
            size = len(lengths)
            counted = np.bincount(text[common], np.log10(counts[at[common]] + 0.5), size)
            score = log_likelihoods(model, group, lengths) / np.log(10) - np.bincount(text, room[group], size)
            rows, n = batch.column("row"), size
            yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id").cast(pa.int64()), batch.column("learned"), pa.nulls(n, pa.int64()), pa.array(lengths),
                                              pa.array(np.bincount(text[common], minlength=n)), pa.array(counted), pa.array(score)], names)
            rare = np.flatnonzero(~common)
            n = len(rare)
            yield pa.RecordBatch.from_arrays([rows.take(pa.array(text[rare])), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_()), pa.array(word[rare]), pa.array(np.ones(n, np.int64)),
                                              pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.nulls(n, pa.float64())], names)

    return run
