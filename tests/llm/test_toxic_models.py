"""The two models of toxic and ordinary texts against a plain version.  All rows are made up for this test."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from deliverylake.llm.toxic_language import learn_ratios, likelihood_ratios


def plain_model(texts, known, heads):
    """Probability of a word after another, with the words and beginnings of both kinds of texts as vocabulary."""
    pairs = Counter(p for t in texts for p in zip(["", *t.split()], t.split()))
    follows, begins = Counter(w for _, w in pairs), Counter(w[:4] for w in {w for _, w in pairs})
    after = defaultdict(list)
    for (prior, _), n in pairs.items():
        after[prior].append(n)

    def mixed(count, counts, lower):
        total = sum(counts)
        return (max(count - 0.75, 0) / total + 0.75 * len(counts) / total * lower) if total else lower

    def chance(prior, word):
        head = mixed(begins[word[:4]], begins.values(), 1 / (len(heads) + 1))
        if word in known:
            alone = mixed(follows[word], follows.values(), head / (heads[word[:4]] + 1))
        elif word[:4] in heads:
            alone = 0.75 * len(follows) / sum(follows.values()) * head
        else:
            alone = 0.75 * len(follows) / sum(follows.values()) * 0.75 * len(begins) / sum(begins.values())
        return mixed(pairs[prior, word], after[prior], alone)

    return chance


def test_ratios_equal_a_plain_version(spark):
    pick = random.Random(1)
    words = ["stone", "stones", "stoned", "river", "riverbed", "a", "of", "glow", "glowing", "mud"]
    kinds = [[" ".join(pick.choice(words[k:8 + k]) for _ in range(pick.randrange(1, 30))) for _ in range(40)] for k in (0, 2)]
    known = {w for texts in kinds for t in texts for w in t.split()}
    ordinary, toxic = (plain_model(texts, known, Counter(w[:4] for w in known)) for texts in kinds)
    ratios = learn_ratios(spark.createDataFrame([(t, k) for k, texts in enumerate(kinds) for t in texts], "text string, label int").repartition(3))
    for text in ("stone river", "mud mud stonewall", "glow unseen of a a", "a", "unseen unseen stone", "stoned glowing riverbed"):
        pairs = list(zip(["", *text.split()], text.split()))
        want = sum(math.log(toxic(*p) / ordinary(*p)) for p in pairs) / len(pairs)
        assert likelihood_ratios(ratios, pa.array([text])).sum() == pytest.approx(want, abs=1e-5)
