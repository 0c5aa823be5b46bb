"""Vector operators against brute force, on made-up vectors with odd rows among them."""

import numpy as np
import pytest

from deliverylake.llm.vector_duplicates import near_duplicate_vectors
from deliverylake.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, text string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(0)
    x = random.standard_normal((400, 16)).astype(np.float32)
    x[300:] = x[random.integers(0, 20, 100)] + 0.12 * random.standard_normal((100, 16)).astype(np.float32)
    x[390:395] = x[0]
    good = [(k, v.tolist(), k % 2, "") for k, v in enumerate(x)]
    odd = [(500, None, 1, ""), (501, [0.0] * 16, 1, ""), (502, [float("nan")] * 16, 1, ""), (503, [None] * 16, 1, ""), (504, x[0].tolist(), None, ""), (505, [], 0, "")]
    return x.astype(float), good + odd


def test_near_duplicates_match_brute_force(spark, vectors):
    x, data = vectors
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(data, SCHEMA), 0.93, miss=1e-6).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(near, False)
    root = np.arange(400)
    for _ in range(400):
        new = np.minimum(root, np.where(near, root, 999).min(1))
        if (new == root).all():
            break
        root = new
    assert [(got[k].n_links, got[k].component_id) for k in range(400)] == list(zip(near.sum(1), root))
    assert all(got[k].n_links == 0 and got[k].kept for k in range(500, 506))


def test_neighbours_are_ranked_exactly_and_mostly_found(spark, vectors):
    x, data = vectors
    rows = spark.createDataFrame(data, SCHEMA)
    got = nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=5).toPandas()
    x = np.concatenate((x, x[:1]))  # the row without a label takes part in the search
    ids = np.append(np.arange(400), 504)
    found = 0
    for query, hits in got.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        hits = hits.sort_values("rank")
        assert hits["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(hits.vec_id)
        assert np.allclose(hits.score, [distance[np.flatnonzero(ids == v)[0]] for v in hits.vec_id], atol=1e-12)
        distance[query] = np.inf
        found += len(set(hits.vec_id) & set(ids[np.lexsort((ids, distance))[:5]]))
    assert got.query_id.nunique() == 20 and found >= 0.9 * 100


def test_every_vector_length_is_searched(spark, vectors):
    x, data = vectors
    short = [(1000 + k, v[:6].tolist(), 0, "") for k, v in enumerate(x[:60])] + [(2000, [1.0, 2.0], 0, "")]
    got = nearest_vectors(spark.createDataFrame(data + short, SCHEMA), spark.createDataFrame([data[7], short[3], short[-1]], SCHEMA), k=3).toPandas()
    assert got.groupby("query_id").size().to_dict() == {7: 3, 1003: 3}  # nothing else has two numbers
    distance = np.sqrt(((x[:60, :6] - x[3, :6]) ** 2).sum(1))
    hits = got[got.query_id == 1003]
    assert hits.vec_id.between(1000, 1059).all() and np.allclose(hits.score, distance[hits.vec_id - 1000])


def test_empty_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == nearest_vectors(none, none).count() == 0
