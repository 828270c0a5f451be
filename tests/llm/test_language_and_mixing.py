"""Languages with little labelled text, and mixing towards targets that are hard or impossible to reach; all texts are made up."""

import random

import numpy as np
import pytest

from martstar.llm.language_id import even_sample, identify_languages
from martstar.llm.source_mixing import mixing_rates, solve_prices

WORDS = {"en": ["the", "house", "with", "and", "river", "thing"], "de": ["das", "haus", "mit", "und", "fluss", "ding"]}


def prose(rng, lang, words=60):
    return " ".join(rng.choices(WORDS[lang], k=words))


def test_a_tiny_sample_draws_no_other_texts(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, lang), lang) for k, lang in enumerate(["en", "de"] * 30)]
    labelled = spark.createDataFrame(rows + [(100, "ok", "xx"), (101, "", "yy")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(labelled, labelled).collect()}
    assert all(got[k] == lang for k, _, lang in rows)


def test_long_texts_leave_room_for_others():
    sample = even_sample(["a" * 5000, "b" * 10, "c" * 300], 600)
    assert [sample.count(c) for c in (b"a", b"b", b"c")] == [295, 10, 295]


@pytest.mark.parametrize("top, concentration, least", [(0.6, 2.0, 0.0), (0.8, 1.0, 0.0), (0.9, 0.3, 0.5), (0.95, 2.0, 0.0)])
def test_prices_equal_a_plain_projected_gradient(top, concentration, least):
    rng = np.random.default_rng(7)
    shares, tokens = rng.dirichlet(np.full(3, concentration), 3000), rng.integers(1, 500, 3000).astype(float)
    gram = (shares * tokens[:, None]).T @ shares
    wanted = np.array([top, (1 - top) / 2, (1 - top) / 2]) * tokens.sum()

    def measure(prices):
        moved = shares @ prices
        rate = np.maximum(least, 1 + moved)
        free = shares[rate > least]
        return (rate * tokens) @ shares, (free * tokens[rate > least, None]).T @ free, (tokens * (rate * moved - 0.5 * (rate - 1) ** 2)).sum()

    missing = solve_prices(measure, gram, wanted, 1e-6)[1]
    rate = ahead = np.ones(3000)
    weight, inverse = 1.0, np.linalg.inv(gram)
    for _ in range(3000):
        new = np.maximum(least, ahead + shares @ (inverse @ (wanted - (ahead * tokens) @ shares)))
        later = (1 + np.sqrt(1 + 4 * weight**2)) / 2
        ahead, rate, weight = new + (weight - 1) / later * (new - rate), new, later
    plain = wanted - (rate * tokens) @ shares
    assert missing @ inverse @ missing <= 1.02 * plain @ inverse @ plain + 1e-6 * wanted.sum()


def test_mixing_reaches_a_distant_target(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS["en"] if rng.random() < share else WORDS["de"], k=1)[0] for _ in range(80)) for share in [k / 80 for k in range(80)]]
    rows = [(k, t, "en" if k > 60 else "de" if k < 20 else None) for k, t in enumerate(texts)]
    got = mixing_rates(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang", {"en": 0.85, "de": 0.15}).collect()
    tokens = np.array([[r.rate * r.n_tokens * p for p in r.posteriors] for r in got]).sum(0)
    assert abs(tokens[1] / tokens.sum() - 0.85) < 0.005 and max(map(abs, got[0].gaps)) < 0.005
