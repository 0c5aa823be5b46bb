"""Training of the hidden Markov language model against sums over all state paths, and its counts of rare words."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deliverylake.llm import hidden_markov as hmm

SEEN = "doc_id long, text string"


@pytest.fixture
def two_states(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 2)
    return hmm.first_model(np.ones(hmm.CLASSES + 1), seed=3)


def test_expected_counts_are_those_of_all_state_paths(two_states):
    model = two_states._replace(start=np.array([0.3, 0.7]), move=np.array([[0.8, 0.2], [0.4, 0.6]]))
    texts = [[3, 5, 3, hmm.CLASSES], [hmm.CLASSES], [7, hmm.CLASSES]]
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((hmm.CLASSES + 1, 2))
    for text in texts:
        chance = {}
        for path in itertools.product((0, 1), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.emit[g, s] for g, s in zip(text, path)])
            chance[path] = p * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        for path, p in chance.items():
            p /= sum(chance.values())
            starts[path[0]] += p
            for a, b in zip(path, path[1:]):
                moves[a, b] += p
            for g, s in zip(text, path):
                emits[g, s] += p
    got = hmm.expected_counts(model, np.concatenate(texts), np.array([len(t) for t in texts]))
    for found, expected in zip(got, (starts, moves, emits)):
        assert np.allclose(found, expected)


def test_spark_sums_the_counts_of_all_texts(spark):
    texts = ["red red blue", "", None, "one two three four " * 100, "red"]
    docs = spark.createDataFrame(list(enumerate(texts)), SEEN).withColumn("share", F.lit(0)).repartition(3)
    model = hmm.first_model(np.ones(hmm.CLASSES + 1))
    total = hmm._summed_counts(docs.select("share", "text").mapInArrow(hmm._class_codes, "share int, codes binary"), model)
    _, group, lengths = hmm.classed(pa.array(texts))
    for found, expected in zip(hmm._parted(total), hmm.expected_counts(model, group, lengths)):
        assert np.allclose(found, expected)
    assert total[:hmm.CLASSES + 1].sum() == pytest.approx(lengths.sum())


def test_words_beyond_the_common_ones_score_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"red blue red w{k % 7} w{k}") for k in range(60)] + [(None, None)], SEEN)
    learned = F.col("doc_id") % 5 != 1

    def scores():
        return {r.doc_id: (r.n_known, r.base_score, r.score) for r in hmm.score_texts(docs, learned).collect()}

    held = scores()
    monkeypatch.setattr(hmm, "COMMON", 2)
    joined = scores()
    assert held.keys() == joined.keys()
    assert all(joined[k] == pytest.approx(held[k]) for k in held)
