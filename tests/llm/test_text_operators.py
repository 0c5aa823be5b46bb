"""Operators on texts against brute-force versions, the tokenizer libraries and held-out labels.

All rows are made up for these tests.
"""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverylake.llm.arrow import slices
from deliverylake.llm.hidden_markov import CLASSES, first_model, log_likelihoods, score_texts
from deliverylake.llm.languages import identify_languages, spread_pieces, suffix_automaton
from deliverylake.llm.packing import ByteCodec, pack_documents, plan_sequences
from deliverylake.llm.pieces import PieceCodec, piece_digests, read_model
from deliverylake.llm.shingle_join import similar_texts, without_copies
from deliverylake.llm.surrogates import resolve, with_surrogates
from deliverylake.llm.text_quality import good_documents, score_quality
from deliverylake.llm.toxic_language import score_toxicity, without_toxic
from deliverylake.llm.words import words

ODD = [None, "", " ", "a", "  two  spaces ", "\n\n x\n \n y", "日本語 😀 \0 end", "x" * 3000, "the " * 3000, "▁mark it's <|endoftext|>"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string"


def prose(seed, n, vocabulary="river stone light under morning garden window quiet letter winter people carry between always".split()):
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary) for _ in range(n))


def rows(texts, lang="en"):
    return [(k, t, lang, "s", len(t or ""), "extra") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_words_match_a_split(spark):
    texts = [t or "" for t in ODD] + ["Ab CD\tab", "cd"]
    found = words(pa.array(texts))
    expected = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for k, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t)]
    assert found.rows.tolist() == [k for k, _ in expected]
    hashes = dict(zip((w for _, w in expected), found.hashes.tolist()))
    assert [hashes[w] for _, w in expected] == found.hashes.tolist() and len(set(hashes.values())) == len(hashes)


def test_pieces_match_the_library(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + ["x▁ ▁y", "stone▁ river ▁ a▁▁ b"] + [prose(k, 60) for k in range(5)]
    got = {r.doc_id: r for r in piece_digests(spark.createDataFrame(rows(texts), DOCS), read_model(path)).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[k].n_tokens == len(ids)
        assert got[k].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    codec = PieceCodec(read_model(path))
    assert codec.merge("▁" + "thestone" * 9) == library.encode("thestone" * 9)


def test_byte_ids_match_the_library(tokenizers):
    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    texts = ODD + [prose(1, 50), "a \n\n b \n", "x\n \n y", "a   b", "one<|endoftext|> two  <|endoftext|><|endoftext|>\n three", "<|endoftext|>", "<|endoftext|"]
    codec = ByteCodec(*(read_model(f"{tokenizers}/byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))
    for text, ids in zip(texts, codec.encode_all(pa.array(texts))):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_every_document_has_a_place_in_a_full_sequence(spark, tokenizers):
    texts = ODD + [prose(k, 20 + 37 * k) for k in range(60)]
    packed = pack_documents(spark.createDataFrame(rows(texts), DOCS).repartition(3), read_model(f"{tokenizers}/byte_bpe_50k.tiktoken"), 256).toPandas()
    assert set(packed.doc_id) == set(range(len(texts)))
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 256
    for _, d in packed.sort_values("piece").groupby("doc_id"):
        assert d.start.tolist() == [0, *np.cumsum(d.length)[:-1]] and (d.length[1:] == 256).all()
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 2


def test_exact_complements_come_first():
    plan = plan_sequences({60: 2, 40: 1, 25: 1, 15: 1, 100: 3}, 100)
    assert sum(n for _, n in plan) == 5 and all(sum(p) == 100 for p, _ in plan)
    assert plan_sequences({}, 100) == []


def test_similar_texts_match_brute_force(spark):
    base = prose(1, 80, [f"w{k}" for k in range(500)]).split()
    texts = ODD + [" ".join(base), " ".join(base)]
    for k in range(25):
        changed = list(base)
        for place in random.Random(k).sample(range(80), k % 9):
            changed[place] = f"new{k}"
        texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(root[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(rows(texts) + [(None, texts[-1], None, None, None, None)], DOCS)
    got = {r.doc_id: r for r in similar_texts(docs).collect()}
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root)]
    assert got[None].component_id is None
    kept = without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(root))


def test_an_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = suffix_automaton(text)
    parts = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    for candidate in itertools.product((1, 2, 3), repeat=4):
        state = 0
        for symbol in candidate:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (candidate in parts)


def test_languages_of_held_out_texts(spark):
    german = "der fluss stein licht unter morgen garten fenster ruhig brief winter leute tragen zwischen immer".split()
    data = rows([prose(k, 30) for k in range(40)]) + [(100 + k, prose(k, 30, german), "de", "s", 9, "extra") for k in range(40)] + [(200, None, "de", "s", 0, ""), (201, "123 !", None, None, None, "")]
    docs = spark.createDataFrame(data, DOCS)
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(got[k].lang_pred == "en" and got[100 + k].lang_pred == "de" for k in range(1, 40, 2))
    assert got[200].lang_pred == got[201].lang_pred == "und"
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_languages_are_learned_from_whole_texts(spark):
    german = "der fluss stein licht unter morgen garten fenster ruhig brief winter leute tragen zwischen immer".split()
    # 64 long documents a language; the German ones all open with English
    data = rows([prose(k, 400) for k in range(200)]) + [(1000 + k, prose(k, 150) + " " + prose(k, 600, german), "de", "s", 9, "") for k in range(200)]
    data += [(5000, prose(7, 40, german), None, "s", 9, "")]
    docs = spark.createDataFrame(data, DOCS)
    assert {r.lang_pred for r in identify_languages(docs, F.lit(True)).where("doc_id = 5000 or doc_id > 1000").collect()} == {"de"}
    text = "".join(chr(0x4E00 + k) for k in range(1000))
    cut = spark.createDataFrame([(text, 300), (text, 1000), ("", 50), (text, 10)], "t string, n int").select(spread_pieces(F.col("t"), F.col("n"))).collect()
    assert [r[0] for r in cut] == ["\n".join((text[:100], text[333:433], text[666:766])), text, "", text[:100]]


def test_the_forward_recursion_sums_over_all_paths():
    model = first_model(np.ones(CLASSES + 1))
    group = np.array([3, 5, 3, CLASSES, 7, CLASSES])
    alpha, expected = None, []
    for k, g in enumerate(group):
        alpha = (model.start if k in (0, 4) else alpha @ model.move) * model.emit[g]
        if g == CLASSES:
            expected.append(np.log(alpha.sum()))
    assert np.allclose(log_likelihoods(model, group, np.array([4, 2])), expected)


def test_language_model_counts(spark):
    texts = ODD + ["Red red blue", "green red"]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows(texts), DOCS), F.col("doc_id") != 11).collect()}
    counts = {}
    for k, t in enumerate(texts[:-1]):
        for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]:
            counts[w] = counts.get(w, 0) + 1
    total, room = sum(counts.values()), 0.5 * (len(counts) + 1)
    assert got[11].held_out and got[11].n_tokens == 3 and got[11].n_known == 2 and got[11].train_tokens == total
    assert got[11].base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.5) / (total + room)) for w in ("green", "red", None)))
    assert all(np.isfinite(r.score) for r in got.values())


def test_toxic_and_bad_texts_are_found(spark):
    texts, labels = list(ODD), []
    for k in range(400):
        toxic, bad = k % 4 == 0, k % 5 == 0
        text = prose(k, 40) + (" you grumblefool" * 3 if toxic else "")
        texts.append(text.upper().replace(" ", "!! ") if bad else text)
        labels.append((len(texts) - 1, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows(texts), DOCS)
    marks = spark.createDataFrame(labels + [(None, None, None)], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.kept for r in score_quality(docs, marks).collect()}
    toxicity = {r.doc_id: r for r in score_toxicity(docs, marks, F.col("doc_id") % 3 != 1).collect()}
    assert sum(quality[k] != bool(q) for k, q, _ in labels) <= 4
    assert sum(toxicity[k].predicted != t for k, _, t in labels if k % 3 == 1) <= 4
    assert all(0 <= r.score <= 1 for r in toxicity.values())
    assert good_documents(docs, marks).columns == without_toxic(docs, marks).columns == docs.columns
    none = marks.limit(0)
    assert without_toxic(docs, none).count() == good_documents(docs, none).count() == len(texts)


def test_toxic_phrases_of_ordinary_words_are_found(spark):
    texts = []
    for k in range(600):
        half = prose(k, 12), prose(1000 + k, 12)
        texts.append((" you are mud " if k % 2 else " mud are you ").join(half))
    docs = spark.createDataFrame(rows(texts), DOCS)
    marks = spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, marks, F.col("doc_id") < 400).collect()}
    assert sum(found[k] != k % 2 for k in range(400, 600)) <= 10


def test_surrogates_keep_form_and_identity(spark):
    texts = ODD + ["Mail jo.99@mail.example.org or JO.99@MAIL.EXAMPLE.ORG, +1 (632) 555-4827.", "632-555-4827 4111 1111 1111 1111 at 10.20.30.40, version 4.0.", 'password=abc123def token = "00ff00ff00ff" Frau Muster']
    docs = spark.createDataFrame(rows(texts), DOCS)
    got = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    assert [got[k].text for k in range(len(ODD))] == ODD
    mail, numbers, secrets = (got[len(ODD) + k].text for k in range(3))
    first, second = re.findall(r"\S+@\S+(?<!,)", mail)
    assert first.upper() == second and "jo.99" not in mail
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4})\.", mail).groups()
    assert numbers.startswith("-".join(phone) + " 4") and "632" not in phone and numbers.endswith("version 4.0.")
    card = [int(c) for c in re.search(r"(4\d{3}(?: \d{4}){3}) at", numbers)[1].replace(" ", "")][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * d, 10)) for d in card[1::2])) % 10 == 0
    assert re.fullmatch(r'password=[a-z0-9]{9} token = "[0-9a-f]{12}" Frau \w+a?\w*', secrets) and "abc123def" not in secrets


def test_international_phone_numbers_keep_country_and_grouping(spark):
    # The numbers are made up for the test.
    texts = ["Call +14875557209 or 487-555-7209.", "Tel. +49 30 1234567, +49301234567", "+44 20 7946 0958 4111 1111 1111 1111", "+33 1.23.45.67.89 and +351 (21) 123-4567", "1+1 is +2, +1234567 is short"]
    got = [r.text for r in with_surrogates(spark.createDataFrame(rows(texts), DOCS), "key").orderBy("doc_id").collect()]
    assert all(re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) for new, old in zip(got, texts)) and got[4] == texts[4]
    first, second = re.fullmatch(r"Call \+1(\d{10}) or (.*)\.", got[0]).groups()
    assert first == second.replace("-", "") != "4875557209"
    first, second = re.fullmatch(r"Tel\. \+49 (\d\d \d{7}), \+49(\d{9})", got[1]).groups()
    assert first.replace(" ", "") == second != "301234567"
    assert re.match(r"\+44 (?!20 7946 0958)", got[2]) and re.search(r" 4\d{3} (?!1111 1111 1111)", got[2])
    assert re.fullmatch(r"\+33 (?!1\.23\.45).* and \+351 (?!\(21\) 123).*", got[3])


def test_people_keep_their_identity(spark):
    given = ["Ada", "Bea", "Cleo", "Dora", "Edda", "Fay", "Gwen", "Hope", "Ines", "Jane", "Kim", "Lea", "Mona", "Nora", "Oda", "Pia", "Ruth", "Sue", "Tess", "Uma"]
    texts = [f"Mrs {g} Stone met Mr. Stone." for g in given] + ["Г-жа Дарья Каменная", "Ms Stone and Miss Ada Field"]
    got = [r.text for r in with_surrogates(spark.createDataFrame(rows(texts), DOCS), "key").orderBy("doc_id").collect()]
    pairs = [re.fullmatch(r"Mrs (\w+) (\w+) met Mr\. (\w+)\.", t).groups() for t in got[:20]]
    assert len({g for g, _, _ in pairs}) == 20 and not {g for g, _, _ in pairs} & set(given)
    assert len({f for _, *both in pairs for f in both}) == 1
    assert re.fullmatch(r"Г-жа [А-Я][а-я]+[ая] [А-Я][а-я]+", got[20])
    assert got[21].startswith(f"Ms {pairs[0][1]} and Miss {pairs[0][0]} ") and pairs[0][1] not in got[21][10:]


def test_short_secrets_do_not_run_out(spark):
    every = spark.range(1000).selectExpr("'secret' as kind", "lpad(id, 3, '0') as plain")
    found = resolve(every, "key").toPandas()
    assert len(found) == found.surrogate.nunique() == 1000 and not set(found.surrogate) & set(found.plain)


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], DOCS)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (similar_texts(docs), identify_languages(docs, F.lit(True)), score_texts(docs, F.lit(True)), score_quality(docs, marks), score_toxicity(docs, marks),
                   with_surrogates(docs, "key"), pack_documents(docs, read_model(f"{tokenizers}/byte_bpe_50k.tiktoken")), piece_digests(docs, read_model(f"{tokenizers}/piece_bpe_32k.model"))):
        assert result.count() == 0


def test_columns_of_any_name_survive_the_replacement(spark):
    names = ["digest", "_new", "_found", "_digest", "found", "row", "place"]
    docs = spark.createDataFrame([("Write to ada.stone@example.org", *range(7)), ("nothing here", *range(7))], "text string, " + ", ".join(f"{n} int" for n in names))
    rows = with_surrogates(docs, "k").orderBy("n_replaced").collect()
    assert [r.n_replaced for r in rows] == [0, 1] and rows[0].text == "nothing here" and "ada.stone" not in rows[1].text
    assert all([r[n] for n in names] == list(range(7)) for r in rows)


def test_texts_are_worked_on_in_pieces_of_two_megabytes():
    batch = pa.record_batch({"text": ["x" * 100_000] * 60 + [None, "x" * 3_000_000]})
    pieces = list(slices([batch], "text"))
    assert pa.Table.from_batches(pieces).equals(pa.Table.from_batches([batch]))
    assert all(p.num_rows == 1 or p.nbytes < 2_200_000 for p in pieces)
