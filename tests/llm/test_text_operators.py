"""Text operators against brute force, exact round trips and held-out accuracy.

Documents, people and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsemart.llm import (
    bpe, fingerprints, language, language_model, mixing, near_duplicates, secrets, surrogates, toxicity, vector_search,
)
from pulsemart.llm.text import tokens, utf8

SCHEMA = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", " ", "\n\t", "a", "é", "x" * 40_000, "word " * 20_000, "日本語のテキスト", "\0", "🙂🙂"]


def _words(draw, count, letters="abcdefghij"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "a", "en", "s")], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# --- search ------------------------------------------------------------------------------------

def test_top_k_equals_brute_force_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.integers(-2, 3, 40) / 256]) for i in range(60)]
    broken = [(100, None), (101, []), (102, [float("nan")] * 40), (103, [None, *[1.0] * 39]), (104, [1.0])]
    table = vector_search.integer_vectors(spark.createDataFrame(vectors + broken, "id long, v array<double>"), "id", "v")
    got = vector_search.top_k(table.where("id < 10"), table, k=5, rows_per_tile=16, queries_per_tile=4, block=8)
    whole = np.array([np.floor(256 * np.array(v)) for _, v in vectors]).astype(int)
    wanted = []
    for q in range(10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == wanted
    assert vector_search.top_k(table.limit(0), table).count() == 0


def test_top_k_broadcasts_no_vectors_and_keeps_large_scores_exact(spark):
    rows = [(i, [2**30 + i, 2**30 - i * i]) for i in range(40)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = vector_search.top_k(table, table, k=3, rows_per_tile=8, queries_per_tile=4, block=1)
    wanted = []
    for q, v in rows:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:3]
        wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


# --- mixing ------------------------------------------------------------------------------------

def test_mix_comes_near_targets_and_reruns_agree(spark):
    draw = random.Random(2)
    rows = [(i, _words(draw, draw.randint(0, 60)), None, draw.choice("aaaaabc")) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies")
    found = mixed.collect()
    sizes = {i: len(text.split()) for i, text, _, _ in rows}
    assert {r["doc_id"]: r["size"] for r in found} == sizes
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 60
    assert max(r["copies"] for r in found) <= 2
    assert sorted(found) == sorted(mixed.collect())


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([(True, "a", 100), (True, "b", 1000), (True, "c", 1000), (False, "", 10)],
                                  "has boolean, name string, source_size long")
    found = {r["name"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # a and the one without a name are full at once; b and c split the rest 2 to 1, until b is full.
    assert found == {"a": 200, "": 20, "b": pytest.approx(1963.333, abs=0.01), "c": pytest.approx(981.667, abs=0.01)}


def test_columns_that_the_mix_carries_change_nothing_else(odd):
    slim = mixing.mix_sources(odd, carry=["doc_id"])
    assert slim.schema["doc"].dataType.names == ["doc_id"]
    columns = ["doc.doc_id", "size", "source_size", "target", "copies"]
    whole = mixing.mix_sources(odd).select(*columns)
    assert sorted(map(str, slim.select(*columns).collect())) == sorted(map(str, whole.collect()))


def test_mixing_odd_rows(odd):
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_sources(odd.limit(0)).count() == 0


# --- near duplicates ---------------------------------------------------------------------------

def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(400):
        a, b = ([draw.choice("abc") for _ in range(draw.randint(0, 12))] for _ in range(2))
        limit = draw.randint(0, 12)
        assert near_duplicates.edit_distance(a, b, limit) == min(_edits(a, b), limit + 1)


def test_duplicate_classes_find_planted_groups_and_leave_others_alone(spark):
    draw = random.Random(4)
    originals = [_words(draw, 80) for _ in range(30)]
    rows, group = [], {}
    for i, text in enumerate(originals):
        for copy in range(draw.choice([1, 1, 2, 5])):
            words = text.split()
            if copy % 2:
                for place in draw.sample(range(80), 4):
                    words[place] = "changed"
            group[len(rows)] = i
            rows.append((len(rows), " ".join(words), None, None))
    rows += [(len(rows), None, None, None), (len(rows) + 1, "", None, None)]
    group[len(rows) - 2] = group[len(rows) - 1] = "empty"
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {i: min(k for k in group if group[k] == group[i]) for i in group}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))


def test_near_duplicates_are_found_among_many_texts_with_the_same_passage(spark):
    draw = random.Random(11)
    passage = _words(draw, 60)
    rows = [(i, f"{passage} {_words(draw, 20)}", None, None) for i in range(3000)]
    for i in range(3):  # every third own word changes, so that only the passage gives common keys
        words = rows[1000 * i][1].split()
        words[60::3] = [f"changed{i}"] * 7
        rows.append((3000 + i, " ".join(words), None, None))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).where("doc_id <> class_id").collect()
    assert sorted(map(tuple, found)) == [(3000, 0), (3001, 1000), (3002, 2000)]


def test_near_duplicates_with_scattered_edits_are_found_down_to_the_threshold(spark):
    draw = random.Random(13)
    rows = []
    for i in range(240):
        words = _words(draw, 100).split()
        rows.append((2 * i, " ".join(words), None, None))
        for place in draw.sample(range(100), (20, 17, 14, 10)[i % 4]):
            words[place] = f"changed{i}"
        rows.append((2 * i + 1, " ".join(words), None, None))
    texts = [text.encode() for _, text, _, _ in rows]
    wanted = {(b, a) for b in range(len(rows)) for a in range(b) if near_duplicates.similar(texts[a].split(), texts[b].split(), 0.8)}
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).where("doc_id <> class_id").collect()
    assert len(wanted) == 240 and set(map(tuple, found)) <= wanted
    for edits in range(4):  # from similarity 0.80 to 0.90
        assert sum(r["class_id"] // 2 % 4 == edits for r in found) >= 0.93 * 60


def test_profiles_pass_all_similar_texts():
    draw = random.Random(12)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 9))).encode() for _ in range(150)]
    data, offsets = utf8(pa.array([x.decode() for x in texts]))
    found = tokens(data, offsets)
    words = [found.hash[found.text == i] for i in range(len(texts))]
    bits = np.array([np.frombuffer(near_duplicates.word_profile(x), np.uint64) for x in words])
    side = np.array([len(x) for x in words]), bits
    passed = near_duplicates.may_be_similar(side, side, 0.7)
    similar = np.array([[near_duplicates.similar(a.split(), b.split(), 0.7) for b in texts] for a in texts])
    assert passed[similar].all() and not passed.all()


def test_texts_a_little_too_different_are_told_apart_without_aligning_them(monkeypatch):
    rng = np.random.default_rng(5)
    first = rng.integers(0, 50, 400)
    changed = lambda words, share: np.where(rng.random(len(words)) < share, rng.integers(0, 50, len(words)), words).astype(np.uint32)
    codes = [changed(first, 0.18) for _ in range(60)]
    codes += [changed(code, 0.1) for code in codes[:5]]
    everything, aligned = np.arange(len(codes)), []
    wanted = {(a, b) for b in everything for a in range(b) if near_duplicates.similar(codes[a].tolist(), codes[b].tolist(), 0.8)}
    align = near_duplicates.similar
    monkeypatch.setattr(near_duplicates, "similar", lambda a, b, similarity: aligned.append(1) or align(a, b, similarity))
    links = near_duplicates.joining_links(codes, list(everything), everything, everything, 0.8, lambda a, b: a < b)
    assert set(links) == wanted == {(i, 60 + i) for i in range(5)}
    assert len(aligned) < 100  # of 2,080 pairs


def test_enough_word_pairs_are_left_in_similar_texts():
    rng = np.random.default_rng(6)
    for _ in range(400):
        a = rng.integers(0, 6, rng.integers(0, 40)).astype(np.uint32)
        b = np.delete(a, rng.integers(0, max(1, len(a)), rng.integers(0, 4))) if len(a) else a
        b = np.where(rng.random(len(b)) < 0.15, 9, b).astype(np.uint32)
        if near_duplicates.similar(a.tolist(), b.tolist(), 0.7):
            assert near_duplicates.enough_pairs(near_duplicates.word_pairs(a), near_duplicates.word_pairs(b), 0.7)


def test_near_duplicates_of_odd_rows(odd):
    assert near_duplicates.duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.drop_near_duplicates(odd).count() == odd.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert near_duplicates.duplicate_classes(odd.limit(0)).count() == 0


# --- BPE ---------------------------------------------------------------------------------------

def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(odd, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    for row in bpe.encode_decode(odd, tokenizer_path).collect():
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == whole.decode(ids, skip_special_tokens=False)


def test_joining_pieces_changes_nothing(tokenizer_path):
    draw = random.Random(5)
    pieces, whole = bpe.PieceEncoder(tokenizer_path, piece_chars=24), Tokenizer.from_file(tokenizer_path)
    for _ in range(150):
        text = "".join(draw.choices(["a", "th", "0", "  ", "\n", "'s", "é", "日", "🙂", "!", "<|endoftext|>", " the"], k=draw.randint(1, 90)))
        assert pieces.encode(text) == whole.encode(text, add_special_tokens=False).ids


# --- secrets -----------------------------------------------------------------------------------

def test_forest_keeps_secrets_and_drops_look_alikes(spark):
    draw = random.Random(6)
    random_hex = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    labelled = []
    for _ in range(150):
        labelled += [(random_hex(), 'the token = "', '" and', "src/a.py", 1), (random_hex(), "fixed in commit ", " by", "src/a.py", 0),
                     (_words(draw, 6).replace(" ", ""), "look at ", " then", "src/a.py", 0)]
    findings = spark.createDataFrame(labelled, "finding string, before string, after string, path string, secret int")
    texts = spark.createDataFrame([(i, _words(draw, 40)) for i in range(50)], "doc_id long, text string")
    judge = secrets.train(findings, secrets.learn_vocabulary(texts))
    first, second, commit = random_hex(), random_hex(), random_hex()
    text = f'é {first[:8]} token = "{first}" then token = "{second}" fixed in commit {commit} abcdefabcdefabcdefgh'
    docs = spark.createDataFrame([(1, text, "src/a.py", "x"), (2, None, None, "x"), (3, "", "", "x")],
                                 "doc_id long, text string, source string, finding string")
    found = [(r["doc_id"], r["start"], r["finding"]) for r in secrets.scan(docs, judge).orderBy("start").collect()]
    assert found == [(1, text.index(first), first), (1, text.index(second), second)]
    assert secrets.scan(docs.limit(0), judge).count() == 0


def test_pattern_for_words_takes_the_longest(spark):
    pattern = secrets.any_of(["on", "one", "ones", "two"])
    row = spark.range(1).select(F.regexp_replace(F.lit("xonesytwoone"), pattern, "-")).first()
    assert row[0] == "x-y--"
    assert secrets.any_of([]) == "(?!)"


# --- toxicity ----------------------------------------------------------------------------------

def test_factorization_machine_learns_a_pair_that_says_more_than_its_terms():
    draw = np.random.default_rng(7)
    a, b = draw.integers(0, 2, (2, 3000))
    ids = [np.array([0, *([1] if x else []), *([2] if y else [])]) for x, y in zip(a, b)]
    model = toxicity.fit(ids, (a & b).astype(np.int64), bits=4, decay=1e-5, epochs=20)
    odds = toxicity.logits(model, np.array([0, 0, 1, 0, 2, 0, 1, 2]), np.array([0, 1, 3, 5, 8]))
    assert (odds[:3] < 0).all() and odds[3] > 0


def test_toxicity_of_odd_rows(odd, spark):
    labelled = spark.createDataFrame([("bad", 1), ("good", 0), (None, 1), ("x", None)], "text string, toxic int")
    rows = toxicity.score_toxicity(odd, toxicity.learn_toxicity(labelled)).collect()
    assert len(rows) == odd.count() and all(0 <= r["toxicity"] <= 1 for r in rows)
    assert toxicity.learn_toxicity(labelled.limit(0)).bias == 0


def test_toxicity_is_learned_alike_from_hashes_made_before_the_join(spark):
    # Made-up texts; every fourth counts as toxic.
    docs = spark.createDataFrame([(i, f"{'vile' if i % 4 == 0 else 'kind'} words {i % 50}") for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    hashed = docs.withColumn("text_hash", F.xxhash64("text")).join(labels, "doc_id")
    one = toxicity.learn_toxicity(docs.join(labels, "doc_id"), max_texts=60, bits=12)
    two = toxicity.learn_toxicity(hashed, max_texts=60, bits=12, text_hash="text_hash")
    assert one.bias == two.bias != 0
    assert np.array_equal(one.weight, two.weight) and np.array_equal(one.vector, two.vector)


def test_copies_of_a_text_do_not_fill_the_sample_of_labels(spark):
    texts = [f"mild words number {i}" for i in range(30)] + [f"nasty words number {i}" for i in range(30)]
    rows = [(text, int(i >= 30)) for i, text in enumerate(texts)] + [("copied mild words", 0)] * 3000 + [("unlabelled", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"), max_texts=61, bits=12)
    scored = toxicity.score_toxicity(spark.createDataFrame([("mild",), ("nasty",)], "text string"), model).collect()
    assert scored[0]["toxicity"] < 0.5 < scored[1]["toxicity"]


# --- personal data -----------------------------------------------------------------------------

def test_shift_is_one_round_tour():
    for size in (1, 2, 7, 100, 257):
        place, seen = 0, set()
        for _ in range(size):
            place = surrogates.shift(place, size, b"key", "t")
            seen.add(place)
        assert seen == set(range(size)) and place == 0


def test_surrogates_keep_kind_format_and_coreference(spark):
    text = ("Mrs. Anna Keller (anna.keller@mail.example.com, +1 (415) 555-0123) paid with 4111 1111 1111 1111 from "
            "93.184.216.34. Frau Keller wrote again from 93.184.216.35; order 1234567890123 is fine.")
    rows = [(1, text, "x"), (2, "call +1 (415) 555-0123", "x"), (3, None, "x"), (4, "version 1.2.3, 12 May", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced string")
    found = {r["doc_id"]: r for r in surrogates.replace_private(docs, "test key").collect()}
    own = {text[r["start"] : r["end"]]: r["surrogate"] for r in found[1]["replaced"]}
    assert list(own) == ["Anna Keller", "anna.keller@mail.example.com", "+1 (415) 555-0123", "4111 1111 1111 1111",
                         "93.184.216.34", "Keller", "93.184.216.35"]
    assert all(old not in found[1]["text"] for old in own)
    first, last = own["Anna Keller"].split()
    assert first in surrogates.GIVEN_NAMES["f", "latin"] and last == own["Keller"]
    assert surrogates.luhn_valid(own["4111 1111 1111 1111"].replace(" ", ""))
    assert own["93.184.216.34"].rpartition(".")[0] == own["93.184.216.35"].rpartition(".")[0]
    assert found[2]["text"] == "call " + own["+1 (415) 555-0123"]
    assert found[3]["text"] is None and found[4]["text"] == rows[3][1] and "1234567890123" in found[1]["text"]


def test_different_originals_get_different_surrogates():
    for kind, originals in {"card": [f"411111111111{i:04}" for i in range(3000)], "ip": [f"10.0.{i % 9}.{i // 9}" for i in range(2000)],
                            "email": [f"a{i}@b.com" for i in range(1000)], "name": [f"Al{c}{d}a Bo" for c in "aeiou" for d in "bcdfg"]}.items():
        originals = [x for x in originals if kind != "card" or surrogates.luhn_valid(x)]
        found = {surrogates.surrogate(kind, x, b"k", "f") for x in originals}
        assert len(found) == len(originals)
        assert all(surrogates.surrogate(kind, x, b"k", "f") != x for x in originals)


# --- fingerprints ------------------------------------------------------------------------------

def test_fingerprints_tell_edited_texts_from_others(spark):
    draw = random.Random(8)
    rows = [(i, _words(draw, 120, "abcde")) for i in range(80)] + [(80, None), (81, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs, fingerprints.learn_lexicon(docs, most_share=0.2)).collect()}
    assert len(found) == len(rows) and found[80]["fingerprint"] == found[81]["fingerprint"]
    assert found[80]["near_next"] == 1
    edited, others = ([found[i][name] for i in range(79)] for name in ("near_edited", "near_next"))
    assert np.mean(edited) > np.mean(others) + 0.2
    assert fingerprints.edited("abcdefgh", "xy") == "abcdefxy" and fingerprints.edited("abcdefgh", "") == "abcdef"


# --- language ----------------------------------------------------------------------------------

def test_language_of_held_out_texts(spark):
    draw = random.Random(9)
    letters = {"aa": "abcdef", "bb": "efghij"}
    vocabulary = {lang: _words(draw, 50, letters[lang]).split() for lang in letters}
    rows = [(" ".join(draw.choices(vocabulary[lang], k=60)), lang) for lang in letters for _ in range(60)]
    known = spark.createDataFrame([*rows[:40], *rows[60:100], ("x", None), (None, "cc")], "text string, lang string")
    learned = language.learn_dictionaries(known)
    assert set(learned) == set(letters)
    tests = spark.createDataFrame([*rows[40:60], *rows[100:], (None, "und"), ("12 !", "und")], "text string, lang string")
    found = language.identify_language(tests, learned).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in found)
    assert all(r["language"]["rejected"] == (r["lang"] == "und") for r in found)


# --- language model ----------------------------------------------------------------------------

def test_model_scores_add_up_and_base_line_equals_brute_force(spark):
    draw = random.Random(10)
    vocabulary = _words(draw, 40).split()
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60))), i % 4 == 0) for i in range(200)]
    rows += [(200, None, True), (201, "UNSEEN Words", True), (201, "UNSEEN Words", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model, rare = language_model.learn(docs.where("NOT held_out"), context_bits=14)
    found = language_model.score(docs, model, rare).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    lists = [[*(text or "").lower().split(), None] for _, text, _ in rows]
    seen = Counter(word for (_, _, held), words in zip(rows, lists) if not held for word in words)
    total = seen.total()
    for row, words in zip(found, lists):
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["n_tokens"] == len(words)
        assert row["n_known"] == sum(w in seen for w in words) and row["score"] < 0
    assert sum(r["score"] for r in found[:200] if r["held_out"]) > 1.3 * sum(r["base_score"] for r in found[:200] if r["held_out"])


def test_decisions_of_all_next_symbols_sum_to_one():
    text = pa.array(["ab ba ab"] * 50)
    data, offsets = utf8(text)
    symbols = np.full(256, language_model.OTHER, np.uint8)
    symbols[[97, 98]] = [2, 3]
    stream, start = language_model.symbol_stream(data, tokens(data, offsets), 50, symbols)
    size = language_model.context_sizes(10).sum() << language_model.BITS
    seen = np.zeros(size, np.float32)
    for slots in language_model.contexts(stream, 10):
        np.add.at(seen, slots + stream, 1)
    model = language_model.Model(language_model.votes(seen.reshape(-1, 64)).reshape(-1), 10, symbols,
                                 np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0, 0)
    # One symbol after the lead of end signs: over all 64 symbols the probabilities sum to 1.
    lead = language_model.LEAD
    streams = np.array([[0] * lead + [s] for s in range(64)], np.uint8).reshape(-1)
    starts = np.arange(65) * (lead + 1) + lead
    logs = language_model.mixed_log10(np.concatenate([streams]), starts, model)
    spelled = 256 - int((symbols != language_model.OTHER).sum())
    logs[language_model.OTHER] += np.log10(spelled)
    assert (10.0**logs).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("most_words", [1, 2_000_000])
def test_score_adds_phrase_counts_to_mixed_predictors(spark, most_words):
    draw = random.Random(12)
    vocabulary = [*_words(draw, 12).split(), "extraordinary", "Administration", "überraschungen"]
    lists = [draw.choices(vocabulary, k=draw.randint(0, 30)) for _ in range(120)] + [["extraordinary"], ["administration", "a"], []]
    rows = [(i, " ".join(words), i % 3 == 0) for i, words in enumerate(lists)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model, rare = language_model.learn(docs.where("NOT held_out"), context_bits=12, most_words=most_words)
    found = {r["doc_id"]: r["score"] for r in language_model.score(docs, model, rare).collect()}

    def after_long(words):
        words = [w.lower() for w in words]
        for i in range(1, len(words)):
            if len(words[i - 1].encode()) >= language_model.LONG:
                yield i, tuple(words[max(0, i - 2) : i]), (words[i], i == len(words) - 1)

    seen, before = Counter(), Counter()
    for (_, _, held), words in zip(rows, lists):
        for _, context, word in after_long(words) if not held else ():
            seen[context, word] += 1
            before[context] += 1
    for (doc, text, _), words in zip(rows, lists):
        data, offsets = utf8(pa.array([text.lower()]))
        stream, start = language_model.symbol_stream(data, tokens(data, offsets), 1, model.symbols)
        total = language_model.summed_log10(stream, start, model)
        ends = np.cumsum([start[0], *(len(w.lower().encode()) + 1 for w in words)])
        expected = total[start[1] - language_model.LEAD] - total[start[0]]
        for i, context, word in after_long(words):
            mixed = total[ends[i + 1]] - total[ends[i]]
            share = (seen[context, word] + language_model.DOUBT * 10**mixed) / (before[context] + language_model.DOUBT)
            expected += np.log10(share) - mixed
        assert found[doc] == pytest.approx(expected, rel=1e-5)


def test_language_model_of_odd_rows_and_of_nothing(odd):
    docs = odd.withColumn("held_out", F.lit(None).cast("boolean"))
    for known in (docs, docs.limit(0)):
        model, rare = language_model.learn(known, context_bits=12)
        found = language_model.score(docs, model, rare).collect()
        assert len(found) == docs.count() and all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
        assert language_model.score(docs.limit(0), model, rare).isEmpty()


def test_signs_that_are_no_letters_have_no_language():
    assert [language.letters(text) for text in ("½ ² ① 12 _", None, "Ab½cd É")] == ["", "", "ab cd é"]


def test_much_copied_texts_keep_fingerprints_of_their_own(spark):
    draw = random.Random(21)
    copied = [_words(draw, 60), _words(draw, 60)]
    texts = [copied[i % 2] if i % 3 == 0 else _words(draw, 60) for i in range(240)] + ["", None, "one", "two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1500")
    try:
        found = fingerprints.compare_with_next(docs, fingerprints.learn_lexicon(docs)).coalesce(8).orderBy("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len({r["fingerprint"] for r in found}) == len({text or "" for text in texts})
    following = texts[1:] + texts[:1]
    for row, text, after in zip(found, texts, following):
        edited = fingerprints.edited(text or "", after or "")
        assert (row["n_chars"], row["edited_sha256"]) == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["near_next"] == 1) == ((text or "") == (after or ""))
