"""The manifest against a plain tree in Python.  All rows are made up for these tests."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from deliverylake.llm.manifest import check_copy

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root, and the siblings of every leaf from the bottom up."""
    places, siblings = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = at // 3 * 3
            siblings[k] += "".join(nodes[run:at] + nodes[at + 1:run + 3])
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], siblings


def expected(rows):
    order = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0)))
    sources = [list(group) for _, group in groupby(order, lambda r: r[1])]
    below = [tree([leaf(r) for r in group]) for group in sources]
    root, above = tree([subroot for subroot, _ in below])
    return {(r[1], r[0]): (leaf(r), subroot, root, digest(siblings[k], above[s]))
            for s, (group, (subroot, siblings)) in enumerate(zip(sources, below)) for k, r in enumerate(group)}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    ids = pick.sample(range(200_000), 2600) + [-5, 1 << 40, (1 << 40) + 1]
    rows = [(i, "wide" if k % 3 else f"s{k % 12}", pick.choice(["en", None]), k, f"text {k}\n é 日") for k, i in enumerate(ids)]
    return [(*r, "x", 7) for r in rows + [(None, None, None, None, None), (4, None, "en", 0, ""), (None, "wide", "de", 1, "no id"), (9, "", None, None, "long " * 40000)]]


def test_digests_equal_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    received = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))).where("doc_id is null or doc_id <> 4")
    want = expected(rows)
    got = {(r.source, r.doc_id): r for r in check_copy(docs, received).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[key]
    for row in rows:
        r = got[row[1], row[0]]
        changed = row[0] == 4 or row[0] is not None and row[0] % 2 == 0 and "\n" in row[4]
        assert r.verified == (not changed) and (r.folded_root == r.root) == (r.verified or False)
    assert got[None, 4].folded_root is None


def test_repeated_rows_count_once_and_empty_tables_have_no_root(spark):
    rows = [(1, "a", "en", 1, "one"), (1, "a", "en", 1, "one"), (1, "a", "en", 1, "other"), (2, "b", "en", 1, "two")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], DOCS)
    got = {r.doc_id: r for r in check_copy(docs, docs).collect()}
    assert len(got) == 2 and all(r.verified for r in got.values())
    assert got[1].leaf == min(leaf(r) for r in rows[:3]) == got[1].subroot
    assert check_copy(docs.limit(0), docs).count() == 0
