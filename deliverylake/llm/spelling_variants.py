"""Grouping of words with their misspellings.

Letters are hashed to a few symbols.  Each word asks for every string of
symbols that is one edit away from its own, so two words one edit apart always
meet, and the few others that meet too are told apart by their real letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.llm.arrow import slices
from deliverylake.session import materialize

#: Letters of a word and times it occurs, at least; how many times more often its right form occurs.
SHORTEST, RAREST, RATIO = 6, 5, 5
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
_WORDS = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % SHORTEST)


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: the words of at least six letters in ``documents(text)``, A-Z in lower case, and how often each occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = Counter()
            for text in batch.column("text").to_pylist():
                if text:  # one byte a letter; what is no letter here becomes "?"
                    found.update(_WORDS.findall(text.encode("latin-1", "replace").lower()))
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_away(word: Column, symbols: str) -> Column:
    """``word`` and all strings that one inserted, deleted or replaced symbol makes of it, each once."""
    def edits(at: Column) -> Column:
        head, tail, rest = word.substr(F.lit(1), at), word.substr(at + 1, F.length(word)), word.substr(at + 2, F.length(word))
        return F.array(F.concat(head, rest), *[F.concat(head, F.lit(s), end) for s in symbols for end in (tail, rest)])

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), edits)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs in ``vocabulary(word, n)`` that are exactly one edit apart, both ways round."""
    size, n_symbols = vocabulary.count(), 4
    while n_symbols ** SHORTEST < size and n_symbols < 26:  # as many short strings of symbols as words
        n_symbols += 1
    symbols = "".join(chr(0x61 + k) for k in range(n_symbols))
    reduced = vocabulary.withColumn("reduced", F.translate("word", LETTERS, "".join(symbols[k % n_symbols] for k in range(len(LETTERS)))))
    asked = reduced.select("word", "n", F.explode(one_edit_away(F.col("reduced"), symbols)).alias("reduced"))
    others = reduced.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return asked.join(others, "reduced").where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def follow(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)``: where the chain of ``forms(word, form)`` that starts at each word ends, after at most ``most`` steps.

    Every round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range((most - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that occurs at least five times in ``documents(text)``.

    Words are runs of at least six letters (A-Z in lower case, a-z, À-ÿ).
    ``n_near`` counts the words that are one edit away.  The commonest of them,
    the first in code-point order if several are, is the word's ``form`` if it
    occurs at least five times as often.  ``root`` is reached by going from form
    to form, and is the word itself if it has none.  Null texts have no words.
    """
    vocabulary = materialize(count_words(documents).where(F.col("n") >= RAREST))
    best = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    right = -F.col("best.col1") >= RATIO * F.col("n")
    near = materialize(best.select("word", "n_near", F.when(right, F.col("best.near")).alias("form"), F.when(right, -F.col("best.col1")).alias("form_n")))
    commonest, steps = vocabulary.agg(F.max("n")).first()[0] or 0, 1
    while RAREST * RATIO ** (steps + 1) <= commonest:
        steps += 1
    roots = follow(near.where("form is not null"), steps)
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
