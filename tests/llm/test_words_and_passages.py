"""Repeated passages and spelling variants against brute-force versions.  All rows are made up for these tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deliverylake.llm.repeated_passages import without_repeats
from deliverylake.llm.spelling_variants import follow, near_words, spelling_variants

DOCS = "doc_id long, text string, row long, word string"


def prose(pick, n, size=400):
    return [f"w{pick.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    shared = [prose(pick, n) for n in (49, 50, 51, 300)]
    docs = [(None, ""), (900, None), (901, ""), (902, "a"), (903, "x " * 200), (904, "\n".join(["x"] * 60)), (905, "X " * 55), (906, "é 日本  z " * 40), (907, "é 日本  z  " * 39)]
    for k in range(120):
        words = prose(pick, pick.randrange(120))
        for passage in pick.sample(shared, pick.randrange(3)):
            start = pick.randrange(max(len(passage) - 60, 1))
            words += passage[start:start + pick.choice([50, 80, 400])] + prose(pick, pick.randrange(5))
        docs.append((k * 7 % 120, pick.choice([" ", "\n", " \t"]).join(words)))
    copy = docs[40][1].split()
    docs += [(500, " ".join(copy)), (501, " ".join(copy[:-1])), (501, " ".join(copy)), (None, " ".join(copy)), (-3, " ".join(copy[3:]))]
    return docs + [(600, "long " + " ".join(prose(pick, 300_000, 50_000)))]


def brute(docs):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    earliest = {}
    for (doc_id, _), words in zip(docs, split):
        if doc_id is not None:
            for k in range(len(words) - 49):
                window = tuple(words[k:k + 50])
                earliest[window] = min(doc_id, earliest.get(window, doc_id))
    out = []
    for (doc_id, _), words in zip(docs, split):
        gone = set()
        for k in range(len(words) - 49):
            if doc_id is not None and earliest[tuple(words[k:k + 50])] < doc_id:
                gone.update(range(k, k + 50))
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(out)


def test_only_words_of_earlier_windows_go(spark, texts):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], DOCS).repartition(5)
    got = Counter(map(tuple, without_repeats(docs).select("doc_id", "n_words", "n_removed", "text").collect()))
    want = brute(texts)
    assert got == want
    assert sum(r[2] > 0 for r in want) > 40
    assert without_repeats(docs.limit(0)).count() == 0


def edits(a, b):
    """Whether exactly one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(4)
    base = ["".join(pick.choice("abcdeé÷ß") for _ in range(pick.randrange(5, 9))) for _ in range(150)]
    words = Counter({"Garden".lower(): 2000, "gardem": 300, "gardemm": 40, "gardemmo": 7, "gardn": 90})
    for word in base:
        at = pick.randrange(len(word))
        for variant, most in ((word, 60), (word[:at] + word[at + 1:], 9), (word[:at] + "f" + word[at:], 9), (word[:at] + "ÿ" + word[at + 1:], 30)):
            words[variant] += pick.randrange(most)
    tokens = [w.upper() if w == "garden" and k % 2 else w for w, n in words.items() for k in range(n)]
    pick.shuffle(tokens)
    texts = [pick.choice([" ", "-", "1", "ж", "\n"]).join(tokens[k::40]) for k in range(40)] + [None, "", "short", "x" * 100_000]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], DOCS)

    counts = {w: n for w, n in Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))).items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if edits(w, o)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    want = {(w, forms[w], root(w), n, len(near[w]), forms[w] and counts[forms[w]]) for w, n in counts.items()}
    got = spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert root("gardemmo") == "garden" and sum(f is not None for f in forms.values()) > 20
    assert spelling_variants(docs.limit(0)).count() == 0


def test_chains_end_at_their_last_word(spark):
    chain = spark.createDataFrame([(str(k), str(k + 1)) for k in range(9)], "word string, form string")
    assert {r.root for r in follow(chain, 9).collect()} == {"9"}


def test_near_words_come_both_ways_and_once(spark):
    vocabulary = spark.createDataFrame([("aaaaaa", 5), ("aaaaaaa", 6), ("aaaaab", 7), ("aaaabb", 8)], "word string, n long")
    pairs = near_words(vocabulary).select("word", "near").collect()
    assert sorted(map(tuple, pairs)) == [("aaaaaa", "aaaaaaa"), ("aaaaaa", "aaaaab"), ("aaaaaaa", "aaaaaa"),
                                         ("aaaaab", "aaaaaa"), ("aaaaab", "aaaabb"), ("aaaabb", "aaaaab")]
