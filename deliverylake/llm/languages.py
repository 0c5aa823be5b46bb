"""Language identification by cross-parsing: how few phrases of each language's sample a text takes.

The labelled sample of a language becomes a suffix automaton, which accepts
exactly the strings that occur in it.  A text is parsed greedily into the
longest phrases that the automaton accepts; the language that needs the fewest
phrases for the text's length wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.llm.arrow import slices
from deliverylake.llm.words import text_bytes

#: Labelled documents of a language that are read, and bytes of them that are learned, at most.
DOCUMENTS, LEARNED = 64, 32_000
#: Characters of the pieces that are taken from a document at even distances.
PIECE = 100
#: Symbols that are parsed in one go; a longer text continues with a new phrase.
LANE = 512
NO_LETTER = "und"


class Automata(NamedTuple):
    """Suffix automata of all languages in one table of next states; state 0 means that no phrase goes on."""

    names: list[str]
    roots: np.ndarray
    symbols: np.ndarray
    table: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


def simplify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of each text with every run of other ASCII characters than letters as one space."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.where(letter, data, 32)[kept].astype(np.uint8), np.concatenate(([0], np.cumsum(kept)))[offsets]


def spread_pieces(text: Column, share: Column) -> Column:
    """About ``share`` characters of a text: all of a short one, else pieces at even distances from start to end."""
    pieces = F.greatest(F.floor(share / PIECE), F.lit(1))
    cut = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda i: F.substring(text, (1 + F.floor(i * F.length(text) / pieces)).cast("int"), F.lit(PIECE)))
    return F.when(F.length(text) <= share, text).otherwise(F.array_join(cut, "\n"))


def learn_languages(labelled: DataFrame) -> Automata:
    """Automata from ``labelled(doc_id, text, lang)``, of which a bounded sample is read for each language."""
    draw = F.xxhash64("doc_id", "lang")
    rows = labelled.where("lang is not null and text is not null").select("text", "lang", draw.alias("draw"))
    chosen = rows.groupBy("lang", F.pmod("draw", F.lit(DOCUMENTS)).alias("slot")).agg(F.min("draw").alias("draw")).collect()
    found = Counter(r.lang for r in chosen)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, LEARNED // n)]), F.col("lang"))
    drawn = rows.where(F.col("draw").isin([r.draw for r in chosen])).select("lang", "draw", spread_pieces(F.col("text"), share).alias("text"))
    texts: dict[str, list[tuple[int, str]]] = {}
    for r in drawn.dropDuplicates(["draw"]).collect():
        texts.setdefault(r.lang, []).append((r.draw, r.text))
    samples = {lang: simplify(pa.array(["\n".join(t for _, t in sorted(some))]))[0][:LEARNED] for lang, some in sorted(texts.items())}
    used = np.unique(np.concatenate([*samples.values(), [32]]))
    symbols = np.full(256, len(used), np.uint8)
    symbols[used] = np.arange(len(used))
    roots, tables, size = [], [np.zeros((1, len(used) + 1), np.int32)], 1
    for sample in samples.values():
        moves = suffix_automaton(symbols[sample].tolist())
        table = np.zeros((len(moves), len(used) + 1), np.int32)
        for state, after in enumerate(moves):
            table[state, list(after)] = [size + s for s in after.values()]
        roots.append(size)
        tables.append(table)
        size += len(table)
    return Automata(list(samples), np.array(roots, np.int32), symbols, np.concatenate(tables))


def count_phrases(automata: Automata, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text takes in each language, and its length in symbols."""
    data, offsets = simplify(texts)
    size = np.diff(offsets)
    lanes = -(-size // LANE)
    row = np.repeat(np.arange(len(size)), lanes)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
    length = np.minimum(LANE, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    data = automata.symbols[data]
    width, flat = automata.table.shape[1], automata.table.ravel()
    roots = np.broadcast_to(automata.roots * width, (len(row), len(automata.roots)))
    state, phrases = roots.copy(), np.ones(roots.shape, np.int32)
    for t in range(int(length[0]) if len(length) else 0):
        n = np.searchsorted(-length, -t, "left")
        symbol = data[start[:n] + t][:, None].astype(np.int32)
        after = flat[state[:n] + symbol]
        ended = after == 0
        phrases[:n] += ended
        after = np.where(ended, flat[roots[:n] + symbol], after) * width
        state[:n] = np.where(after == 0, roots[:n], after)
    total = np.zeros((len(size), len(automata.roots)))
    np.add.at(total, row, phrases)
    return total, size


def identify_languages(documents: DataFrame, learned_from: Column) -> DataFrame:
    """``(doc_id, lang_pred, score)`` and the columns of ``documents(doc_id, text, lang)`` named in ``learned_from``.

    Rows where ``learned_from`` holds teach the languages; ``lang`` and
    ``doc_id`` play no part in a prediction.  ``score`` compares the winner's
    phrases with those of the others; ties go to the first name.  A text that
    is null or has no letter is ``und`` with score 0, as is every text if no
    row has a label.
    """
    automata = learn_languages(documents.where(learned_from)) if documents.where(learned_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).head(1) else None
    shared = documents.sparkSession.sparkContext.broadcast(automata)  # at most 2 * LEARNED states for each language

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if automata is None:
                best, score = np.full(len(texts), NO_LETTER, object), np.zeros(len(texts))
            else:
                phrases, _ = count_phrases(automata, texts)
                share = np.exp(phrases.min(1, keepdims=True) - phrases)
                best = np.where(readable, np.array(automata.names, object)[phrases.argmin(1)], NO_LETTER)
                score = np.where(readable, 1 / share.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
