"""Corpus operators on small made-up rows: brute force, exact round trips, held-out accuracy and odd input."""

import base64
import hashlib
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from martstar.llm import edit_fingerprints, language_id, license_scan, near_duplicates, passage_quality, quality_rules, secret_scan, source_mixing, subword, web_archive
from martstar.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id string"
SYLLABLES = {"en": ["the", "ing", "an", "er", "wh", "ou"], "de": ["sch", "ung", "ein", "ß", "über", "icht"]}
# Made up for the tests, as are all other keys below.
KEY = "c0ffee00" * 4


def prose(rng, lang="en", words=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, words=1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Prose and junk in two languages, near and exact copies, and odd texts; the last columns clash with those of results."""
    rng = random.Random(4)
    texts = [(prose(rng, lang), lang) for lang in ("en", "de") for _ in range(60)]
    texts += [(edited(rng, texts[k // 8][0], k % 8), "en") for k in range(48)]
    texts += [("### ".join(prose(rng).split(" ")), "en") for _ in range(40)]
    texts += [(t, None) for t in ("", None, " \n\t", "one two", "ONE two", "12 34", "é▁ ▁x  日本 🎉\r\n", "ab" * 3000, f"x token = '{KEY}' y", "Released under the MIT License.")]
    return [(k, t, lang, "s", len(t or ""), "x", "y") for k, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], int("###" not in r[1]), 0) for r in rows[:208]] + [(3, None, None)], "doc_id long, quality int, toxic int")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(rows, documents):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {k: r.component_id for k, r in got.items()} == group
    assert all(r.n_shingles == len(sets[k]) and r.kept == (group[k] == k) for k, r in got.items())
    assert len(set(group.values())) < len(group) - 15


def test_quality_counts_and_verdicts(rows, documents, labels):
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents, labels).collect()}
    for doc_id, text, *_ in rows:
        text, r = text or "", got[doc_id]
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w))
        if not r.base_failed:
            assert r.kept == ("###" not in text)


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(1)
    x = rng.random((600, 2))
    model = quality_rules.fit_trees(x, ((x[:, 0] + 0.3 * rng.random(600)) > 0.6).astype(float), np.array([1, -1]))
    grid = np.linspace(0, 1, 50)
    for fixed in (0.2, 0.8):
        assert (np.diff(model.scores(np.column_stack([grid, np.full(50, fixed)]))) >= 0).all()
        assert (np.diff(model.scores(np.column_stack([np.full(50, fixed), grid]))) <= 0).all()


def test_passage_quality_on_unseen_documents(documents, labels):
    known = documents.where("doc_id % 2 = 0").select("doc_id", "text").join(labels, "doc_id")
    got = {r.doc_id: r.score for r in passage_quality.score_quality(documents, known).collect()}
    unseen = [(got[r.doc_id] >= 0.5) == (r.quality == 1) for r in labels.where("quality is not null").collect() if r.doc_id % 2]
    assert np.mean(unseen) > 0.95 and all(0 <= s <= 1 for s in got.values())


def test_languages_of_unseen_documents(documents):
    got = {r.doc_id: r for r in language_id.identify_languages(documents, documents.where("doc_id % 3 = 0")).collect()}
    assert np.mean([got[r.doc_id].lang_pred == r.lang for r in documents.collect() if r.doc_id % 3 and r.doc_id < 160]) > 0.97
    assert [got[k].lang_pred for k in (208, 209, 210, 213)] == ["und"] * 4


def test_automaton_spells_all_substrings():
    text = b"abcababcaab"
    moves = language_id.suffix_automaton(text)
    paths, states = {b""}, [(b"", 0)]
    while states:
        spelled, at = states.pop()
        for byte, to in moves[at].items():
            paths.add(spelled + bytes([byte]))
            states.append((spelled + bytes([byte]), to))
    assert paths == {text[a:b] for a in range(len(text) + 1) for b in range(a, len(text) + 1)}


def test_mixing_meets_targets(documents):
    got = source_mixing.mixing_rates(documents, "lang", {"en": 0.4, "de": 0.6}).collect()
    tokens = sum(np.array(r.posteriors) * r.n_tokens * r.rate for r in got)
    assert np.allclose(tokens / tokens.sum(), [0.6, 0.4], atol=1e-4) and min(r.rate for r in got) >= 0
    assert all(r.copies in (int(r.rate), int(r.rate) + 1) for r in got)


def test_archives_give_back_every_page(spark):
    html = [(1, "a"), (2, ""), (3, None), (4, "a"), (5, "WARC/1.1\r\n\r\n" + "é" * 40_000), (6, "b\r\n\r\nWARC/1.1\r\n"), (7, "\n")]
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    web_archive.write_archives(spark.createDataFrame([(k, f"http://x/ {k}\n" if k > 1 else None, h) for k, h in html], "page_id long, url string, html string"), folder, segment_bytes=1000)
    got = {r.page_id: tuple(r)[1:] for r in web_archive.read_archives(spark, folder).collect()}
    response = {"a": 4, "": 3}
    for k, h in html:
        payload, first = (h or "").encode(), response.get(h or "", k)
        assert got[k] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first == k else "revisit", None if first == k else first)
    with pytest.raises(ValueError):
        list(web_archive.parse_records(web_archive.warc_record({"WARC-Type": "response"}, b"abc")[:-2]))


def test_licences(rows, documents):
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    assert (got[217].n_base, got[217].first_word, got[217].labels, got[217].score) == (1, 1, "mit", 1.0)
    assert all(r.n_base == 0 and r.labels == "" and r.first_word is None for k, r in got.items() if k != 217)


def test_licence_templates_match_at_every_word(spark):
    short, long = " ".join(f"s{k}" for k in range(12)), " ".join(f"l{k}" for k in range(60))
    texts = ["x " * k + short.replace(" ", " x ") + " y" * 20 for k in range(32)] + ["x " * k + long for k in range(8)]
    texts += [short.replace("s1 ", "s2 ").replace("s3 ", "s2 "), "s0 s1 s2 s3 s4 s5 " + "x " * 30 + "s6 s7 s8 s9 s10 s11"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = license_scan.scan_licenses(table, {short: "short", long: "long"}, threshold=0.9).select("labels", "score").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [("short", 1.0)] * 32 + [("long", 1.0)] * 8 + [("", 0.0)] * 2


def test_each_notice_gets_its_own_license(spark):
    gnu = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU {1} License for more details."
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        (gnu.format("program", "General Public", "2"), "gpl-2"), (gnu.format("program", "General Public", "3"), "gpl-3"),
        (gnu.format("library", "Lesser General Public", "2.1"), "lgpl-2.1"), (gnu.format("library", "Lesser General Public", "3"), "lgpl-3"), (gnu.format("program", "Affero General Public", "3"), "agpl-3"),
        ("Foo is licensed under the GNU Affero General Public License, version 3.", "agpl-3"), ("The General Public had no license in version 3 of the GNU story; the library is free.", ""),
        (creative.format(""), "cc-by"), (creative.format("-ShareAlike"), "cc-by-sa"), (creative.format("-NonCommercial"), "cc-by-nc"), (creative.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd"),
        ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "apache-2"),
    ]
    notices.append((notices[0][0] + " Or: " + notices[8][0], "cc-by-sa,gpl-2"))
    texts = [text for text, _ in notices] + [f"{'word ' * 50}{text} {'more ' * 50}" for text, _ in notices]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [label for _, label in notices] * 2


@pytest.mark.parametrize("dropout", [0.0, 0.3, 1.0])
def test_pieces_decode_to_the_text(rows, documents, dropout):
    encoded = subword.encode_documents(documents, piece_model(), dropout)
    assert encoded.where("not lossless").isEmpty()
    assert {r.doc_id: r.text for r in subword.decode_documents(encoded, piece_model()).collect()} == {r[0]: r[1] or "" for r in rows}


def test_pieces_without_dropout_are_the_library_s(rows):
    from sentencepiece import SentencePieceProcessor

    model, vocabulary = SentencePieceProcessor(model_file=piece_model()), subword.Vocabulary(subword.read_pieces(piece_model()))
    texts = [r[1] or "" for r in rows if "▁" not in (r[1] or "")]
    ids, at = subword.encode_texts(pa.array(texts), np.arange(len(texts)), vocabulary, 0.0, 0)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [model.encode(t) for t in texts]


def test_each_place_of_a_word_has_its_own_dropout(rows, monkeypatch):
    vocabulary = subword.Vocabulary(subword.read_pieces(piece_model()))
    texts = pa.array([" ".join(["international"] * 3000), *(r[1] or "" for r in rows)])
    ids, at = subword.encode_texts(texts, np.arange(len(texts)), vocabulary, 0.1, 0)
    words = "".join("|" * int(vocabulary.bytes[vocabulary.bytes_at[k]] == 32) + f"{k}," for k in ids[: at[1]]).split("|")
    assert len(set(words)) > 20
    monkeypatch.setattr(subword, "_alike", lambda words, *_: np.arange(len(words)))
    assert [x.tolist() for x in subword.encode_texts(texts, np.arange(len(texts)), vocabulary, 0.1, 0)] == [ids.tolist(), at.tolist()]


def test_fingerprints_follow_edits(rows, documents):
    got = {r.doc_id: r for r in edit_fingerprints.compare_fingerprints(documents).collect()}
    for k, (doc_id, text, *_) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        changed = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
    assert got[0].fingerprint == got[120].fingerprint
    assert np.mean([got[k].near_edited for k in range(120)]) > np.mean([got[k].near_next for k in range(120)]) + 0.4


def test_long_texts_keep_their_fingerprint_under_a_new_header():
    rng = random.Random(7)
    texts = [prose(rng, words=20_000)[:100_000] for _ in range(12)]
    found, headed = (edit_fingerprints.fingerprints([header + t for t in texts]) for header in ("", "a new head" * 4))
    assert edit_fingerprints.likeness(found, headed).mean() > 0.8
    together = edit_fingerprints.fingerprints([*texts[:2], *(t[:3000] for t in texts * 8)])
    assert (together[:2] == found[:2]).all() and (together[2:14] == edit_fingerprints.fingerprints([t[:3000] for t in texts])).all()


def test_similar_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    found = rng.integers(0, 16, (300, 128))
    for k in range(100, 300):
        found[k] = found[k % 40 if k < 200 else k - 100]
        places = rng.permutation(128)[: (0, 12, 25, 26)[k % 4]]
        found[k, places] = (found[k, places] + 1) % 16
    alike = (found[:, None] == found).mean(2) >= 0.8
    group = np.arange(300)
    for _ in range(300):
        group = np.where(alike, group, 300).min(1)
    table = spark.createDataFrame([(k, "".join(f"{v:x}" for v in row)) for k, row in enumerate(found)], "doc_id long, fingerprint string")
    got = sorted(map(tuple, edit_fingerprints.similar_fingerprints(table).collect()))
    assert got == list(zip(range(300), group.tolist(), (alike.sum(1) - 1).tolist()))


def test_secrets(rows, documents):
    model = secret_scan.learn_secrets(documents)
    got = {r.doc_id: r for r in secret_scan.find_secrets(documents, model).collect()}
    start = rows[216][1].index("token")
    base = f"assign:{start}:{start + 9 + len(KEY)},hex:{start + 9}:{start + 9 + len(KEY)}"
    assert (got[216].spans, got[216].base_sha256) == (base, hashlib.sha256(base.encode()).hexdigest())
    assert {r.spans for k, r in got.items() if k < 208} == {""}
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents, model).collect()}
    assert KEY not in texts[216] and all(texts[r[0]] == r[1] for r in rows[:208])


def test_network_finds_keys_by_their_looks():
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789abcdefghijkmnpqrstuvwxyz", k=32))
    word = lambda: "".join(rng.choices(SYLLABLES["en"], k=10))
    shown = lambda text: secret_scan._window(f"is {text} so", 3, 3 + len(text))
    windows, truth = [shown(make()) for _ in range(300) for make in (key, word)], np.tile([1.0, 0.0], 300).astype(np.float32)
    model = secret_scan.fit_secret_model(windows, truth)
    found = [model.scores([shown(make()) for _ in range(100)]) >= model.threshold for make in (key, word)]
    assert found[0].mean() > 0.9 and found[1].mean() < 0.05
    inside, around = [word() + key() + word() for _ in range(50)], [key()[:24] + KEY + key()[:24] for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"text": inside + around + [word() + word() + word() for _ in range(50)]})
    redacted = next(secret_scan._scan(model, "#")(iter([batch]))).column("text").to_pylist()
    assert np.mean([t == "#" for t in redacted[:50]]) > 0.9 and np.mean([t == "###" for t in redacted[50:100]]) > 0.8
    assert np.mean(["#" in t for t in redacted[100:]]) < 0.15


def test_forms_of_keys_that_were_never_taught(documents):
    """Random strings in forms that are made up for this test, though shaped like real credentials."""
    rng = random.Random(6)
    some = lambda n, letters="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "".join(rng.choices(letters, k=n))
    forms = [lambda: f"xoxb-{some(12, '0123456789')}-{some(24)}", lambda: "npm_" + some(36), lambda: f"SG_{some(22)}_{some(43)}", lambda: some(32, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")]
    model = secret_scan.learn_secrets(documents)
    spans = lambda texts: next(secret_scan._scan(model, None)(iter([pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})]))).column("spans").to_pylist()
    for form in forms:
        assert np.mean([s != "" for s in spans([f"see {form()} for" for _ in range(100)])]) >= 0.9
    plain = ["see " + "_".join(rng.choices(SYLLABLES["en"], k=12)) + " for" for _ in range(200)]
    assert np.mean([s != "" for s in spans(plain)]) <= 0.05


def test_every_document_teaches_the_network(spark):
    """The findings go into several parts; a document of any part changes the model, and the parts together know keys by their looks. All texts are made up."""
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    table = spark.createDataFrame([(k, prose(rng)) for k in range(600)], "doc_id long, text string").cache()
    learn = lambda documents: secret_scan.learn_secrets(documents, part_size=150, passes=2)
    model = learn(table)
    for k in (77, 310):
        assert not np.array_equal(learn(table.where(f"doc_id <> {k}")).letters, model.letters)
    shown = lambda text: secret_scan._window(f"is {text} so", 3, 3 + len(text))
    assert (model.scores([shown(some(32)) for _ in range(200)]) >= model.threshold).mean() > 0.9
    assert (model.scores([shown("_".join(rng.choices(SYLLABLES["en"], k=12))[:40]) for _ in range(200)]) >= model.threshold).mean() < 0.05


def test_unclear_secrets_keep_their_recall():
    """One in ten strings is a secret, and looks like the others."""
    rng = random.Random(3)
    windows = [secret_scan._window(text, 0, len(text)) for text in ("".join(rng.choices(SYLLABLES["en"], k=10)) for _ in range(1000))]
    truth = np.array([rng.random() < 0.1 for _ in windows], np.float32)
    model = secret_scan.fit_secret_model(windows, truth)
    held = np.arange(1000) % 5 == 0
    found = model.scores(windows)[held] >= model.threshold - 1e-6
    assert found[truth[held] == 1].mean() >= 0.98
    assert abs(model.precision - truth[held][found].mean()) < 0.02


def test_empty_tables_and_repeated_rows(spark, documents, labels):
    """Every operator gives an empty result for an empty table, and takes nulls in any column and repeated rows."""
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None,) * 7, (1, None, None, None, None, None, None), (2, "a b", "en", None, None, None, None), (2, "a b", "en", None, None, None, None)], SCHEMA)
    runs = [
        near_duplicates.near_duplicates, lambda d: quality_rules.judge_quality(d, labels.limit(0)), lambda d: passage_quality.score_quality(d, d.selectExpr("doc_id", "text", "1 as quality")),
        lambda d: language_id.identify_languages(d, d), lambda d: source_mixing.mixing_rates(d, "lang", {"en": 1.0}), license_scan.scan_licenses, lambda d: subword.encode_documents(d, piece_model()),
        edit_fingerprints.compare_fingerprints, lambda d: secret_scan.find_secrets(d, secret_scan.learn_secrets(d)),
    ]
    for run in runs:
        assert run(none).count() == 0
        assert run(odd).count() == 4


def test_pipeline_keeps_good_documents_once(spark, rows, documents, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    got = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in got.collect()}
    assert set(range(120)) <= ids and not ids & set(range(168, 208)) and not ids & {120, 128, 136}
    assert got.where("not lossless").isEmpty()
