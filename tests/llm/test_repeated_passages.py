"""Removal of repeated passages against a search of every string, on made-up texts."""

import random
from collections import defaultdict

import pytest

from martstar.llm import repeated_passages
from martstar.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n long, core string, start string, text_hash string"


def by_hand(rows, length, keep_first):
    places = defaultdict(list)
    texts = sorted(rows, key=lambda r: r[0])
    for doc_id, text in texts:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            places[data[k : k + length]].append((doc_id, k))
    out = {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            copies = places[data[k : k + length]]
            if copies[0] != (doc_id, k) if keep_first else len(copies) > 1:
                gone[k : k + length] = [True] * length
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and gone[k])]
        out[doc_id] = (len(data), bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2])))
    return out


def removed(spark, rows, length, keep_first):
    frame = spark.createDataFrame([(*r, 1, "a", "b", "c") for r in rows], SCHEMA).repartition(4)
    return {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeated_passages(frame, length, keep_first).collect()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 400))) for _ in range(60)]
    for k in range(60):
        source = texts[rng.randrange(10)]
        start = rng.randint(0, len(source))
        texts.append(texts[-1 - k][:50] + source[start : start + rng.randint(10, 200)] + "".join(rng.choices("xyz", k=30)))
    return list(enumerate(texts + texts[:3] + [None, "", "a" * 300, "ab" * 90, "日本" * 30, "é" * 5]))


@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_a_search_of_every_string(spark, rows, keep_first):
    assert removed(spark, rows, 20, keep_first) == by_hand(rows, 20, keep_first)


def test_crowded_classes_and_cut_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 2)
    assert removed(spark, rows, 20, False) == by_hand(rows, 20, False)


def test_odd_tables(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "made up " * 40
    alike = spark.createDataFrame([(None, text, 1, "", "", ""), (None, text, 1, "", "", ""), (5, text[:190], 1, "", "", "")], SCHEMA)
    assert sorted(len(r.kept) for r in remove_repeated_passages(alike, keep_first=False).collect()) == [0, 0, 190]
