"""Importance resampling against a version that counts every feature by hand, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from martstar.llm import importance_sampling
from martstar.llm.importance_sampling import importance_sample

SCHEMA = "doc_id long, text string, score string, rank string, n_words string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def by_hand(documents, target, buckets=10_000):
    def count(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t)[1])

    s, t = count(text for _, text in documents), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text in documents:
        words, found = features(text)
        at = [crc32(f.encode()) % buckets for f in found]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in at]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(enough[: 25 * len(enough) // 100], 1):
        row[5] = place
    return sorted(map(tuple, out))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    vocabulary = ["the", "River", "ÉTÉ", "ß", "x1", "日本", "don't", "a-b", "C"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(150)]
    return list(enumerate(texts + [None, "", " .,\n", "one", "Z" * 5000, "a b\tc\0d" * 20]))


def test_equals_features_counted_by_hand(spark, documents, monkeypatch):
    target = ["the River runs", "x1 ß the river", None, ""]
    rows = spark.createDataFrame([(*r, "a", "b", "c") for r in documents], SCHEMA).repartition(5)
    got = importance_sample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(tuple(r) for r in got.collect()) == by_hand(documents, target)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = "some words and Other words " * 9
    whole = Counter(h for runs in importance_sampling.feature_hashes(text.encode(), 3) for h in runs)
    words = features(text)[0]
    assert whole == Counter(crc32(" ".join(words[k : k + n]).encode()) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    for size in (1, 7, 40):
        monkeypatch.setattr(importance_sampling, "PIECE_BYTES", size)
        assert Counter(h for runs in importance_sampling.feature_hashes(text.encode(), 3) for h in runs) == whole


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_sample(none, none).count() == 0
    same = spark.createDataFrame([(1, "word " * 30, "", "", "")] * 8 + [(None, "word " * 30, "", "", "")], SCHEMA)
    assert sorted(r.rank for r in importance_sample(same, none).collect() if r.rank) == [1, 2]
