"""Soft-membership mixing: how often to show each document so that domains reach their target shares.

A classifier fitted on labelled documents gives every document a posterior
over domains, not one domain; it learns from word profiles made in tasks, so
that no text passes through the driver. A projected-gradient solver then finds one
non-negative rate per document, such that the expected tokens of every domain
match the targets. Documents stay distributed: a step sends one number per
domain to the driver and back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import Workspace, in_tasks, labelled_sample
from martstar.llm.text_blocks import U64, Words, text_slices

WORD_BUCKETS = 512
STEPS = 60
PENALTY = 1e-6


def word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and square roots of the shares of hashed words."""
    words = Words(texts)
    places = words.rows * WORD_BUCKETS + (words.hashes % U64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(places, minlength=len(texts) * WORD_BUCKETS).reshape(len(texts), WORD_BUCKETS)
    return words.counts, np.sqrt(counts / np.maximum(1, words.counts)[:, None])


def _labelled_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, domain, profile) from (doc_id, domain, text); a profile is WORD_BUCKETS half-precision numbers."""
    for part in text_slices(batches):
        profiles = word_profiles(part.column("text"))[1].astype(np.float16)
        yield part.select(["doc_id", "domain"]).append_column("profile", pa.array([row.tobytes() for row in profiles], pa.binary()))


def fit_domains(profiles: np.ndarray, domains: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a multinomial logistic regression, one column per domain; the last row is the bias."""
    x = np.ones((len(profiles), WORD_BUCKETS + 1), np.float32)
    x[:, :-1] = profiles
    truth = np.eye(domains.max() + 1, dtype=np.float32)[domains]
    truth /= truth.sum(0) * truth.shape[1]
    weights = np.zeros((x.shape[1], truth.shape[1]))
    share = truth.sum(1, keepdims=True)
    for _ in range(steps):
        weights -= 2.0 * (x.T @ (_softmax(x @ weights) * share - truth) + 1e-5 * weights)
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _memberships(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, x = word_profiles(part.column("text"))
            posteriors = _softmax(x @ weights[:-1] + weights[-1])
            at = np.arange(part.num_rows + 1, dtype=np.int32) * weights.shape[1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(at, posteriors.reshape(-1))], ["doc_id", "n_tokens", "posteriors"])

    return run


def _rate(prices: np.ndarray, least: float) -> Column:
    """A rate of 1 (or ``least``) moved by the prices of a document's domains, and cut off at ``least``."""
    moved = sum((F.col("posteriors")[k] * float(p) for k, p in enumerate(prices)), F.lit(max(1.0, least)))
    return F.greatest(F.lit(least), moved)


def solve_prices(measure: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], gram: np.ndarray, wanted: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Prices whose rates bring each domain's tokens closest to ``wanted``, and what is still missing.

    Gradients add up in the prices, and only the rates made from them are
    projected. ``measure`` gives, for some prices, the tokens of each domain, the
    Gram matrix of the documents that are free to move, which scales the next
    step, and the value that a step must not lower. A small penalty on prices
    keeps them finite where no rates reach the targets.
    """
    prices, step, best, kept = np.zeros(len(wanted)), np.zeros(len(wanted)), -np.inf, (np.zeros(len(wanted)), wanted)
    for _ in range(STEPS):
        tokens, free, value = measure(prices)
        value = wanted @ prices - value - PENALTY / 2 * prices @ gram @ prices
        if value < best - 1e-12 * abs(best):
            step = step / 2
            prices = kept[0] + step
            continue
        best, kept = value, (prices, wanted - tokens)
        slope = kept[1] - PENALTY * gram @ prices
        if np.abs(slope).max() <= tolerance * wanted.sum():
            break
        step = np.linalg.lstsq(free + PENALTY * gram, slope, rcond=None)[0]
        prices = prices + step
    return kept


def mixing_rates(documents: DataFrame, label: str, targets: dict[str, float], size: float | None = 1.0, least: float = 0.0, labelled_rows: int = 2_000, tolerance: float = 1e-6) -> DataFrame:
    """The rate at which to draw each document for the domains to reach their shares of tokens.

    ``label`` names the column that holds a document's known domain (null where
    unknown), ``targets`` the wanted share of each domain; a domain left out gets
    none. ``size`` is the number of tokens wanted, as a multiple of those there
    are; None takes the smallest size that no domain has to shrink for. Rates are at
    least ``least``.

    Of all rates that come closest to the wanted tokens, those nearest to 1 are
    taken. The search ends where no change of rates brings the domains closer, up
    to ``tolerance`` of all tokens, or after 60 passes.

    Returns one row per input row: doc_id, n_tokens (words), posteriors (in the
    order of the sorted domain names), domain (the likeliest), rate, copies
    (a whole number whose expectation is the rate, drawn by a hash of doc_id), and
    gaps (the same in every row: per domain the expected tokens still missing, as a
    share of all wanted ones).
    Blank and null texts have no tokens and the posterior of an empty profile.
    Without any labelled row, every rate is 1 and posteriors, domain and
    gaps are null. An empty table gives an empty result; further columns are ignored.
    """
    work = Workspace(documents.sparkSession, "source-mixing")
    kind = dict(documents.dtypes)["doc_id"]
    labelled = labelled_sample(documents.select("doc_id", F.col(label).alias("domain"), "text"), "domain", labelled_rows)
    sample = in_tasks(labelled, _labelled_profiles, f"doc_id {kind}, domain {dict(labelled.dtypes)['domain']}, profile binary").toPandas().sort_values(["doc_id", "profile"])
    copies = F.floor(F.col("rate") + F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("copies")), F.lit(1 << 40)) / float(1 << 40)).alias("copies")
    known = sorted(set(sample["domain"]))
    if not known:
        counts = documents.select("doc_id", F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("([^\\x20\\x09-\\x0D]+)"))).cast("long").alias("n_tokens"))
        return counts.select("*", F.lit(None).cast("array<double>").alias("posteriors"), F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"), F.lit(1).cast("long").alias("copies"), F.lit(None).cast("array<double>").alias("gaps"))
    profiles = np.frombuffer(b"".join(sample["profile"]), np.float16).reshape(-1, WORD_BUCKETS)
    weights = fit_domains(profiles, np.array([known.index(d) for d in sample["domain"]]))
    members = work.write(in_tasks(documents.select("doc_id", "text"), _memberships(weights), f"doc_id {kind}, n_tokens long, posteriors array<double>"), "memberships")

    each = range(len(known))
    gram = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("posteriors")[i] * F.col("posteriors")[j]), F.lit(0.0)) for i in each for j in each)).first()
    gram = np.array(gram).reshape(len(known), -1)
    there = gram.sum(1)
    shares = np.array([targets.get(d, 0.0) for d in known])
    shares = shares / max(shares.sum(), 1e-12)
    wanted = shares * (size * there.sum() if size is not None else np.max(there / np.maximum(shares, 1e-12), where=shares > 0, initial=0.0))
    pairs = [(i, j) for i in each for j in each if i <= j]

    def measure(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        rate, tokens = F.col("rate"), F.col("n_tokens")
        moved = sum((F.col("posteriors")[k] * float(p) for k, p in enumerate(prices)), F.lit(0.0))
        free = F.when(rate > least, tokens).otherwise(0)
        value = tokens * (rate * moved - 0.5 * (rate - max(1.0, least)) * (rate - max(1.0, least)))
        sums = members.withColumn("rate", _rate(prices, least)).agg(*(F.sum(rate * tokens * F.col("posteriors")[k]) for k in each), *(F.sum(free * F.col("posteriors")[i] * F.col("posteriors")[j]) for i, j in pairs), F.sum(value)).first()
        matrix = np.zeros((len(known), len(known)))
        for (i, j), x in zip(pairs, sums[len(known) :]):
            matrix[i, j] = matrix[j, i] = x
        return np.array(sums[: len(known)]), matrix, sums[-1]

    prices, missing = solve_prices(measure, gram, wanted, tolerance) if there.sum() else (np.zeros(len(known)), np.zeros(len(known)))
    gaps = F.array(*(F.lit(float(g)) for g in missing / max(wanted.sum(), 1e-12)))
    place = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    rated = members.select("doc_id", "n_tokens", "posteriors", F.element_at(F.array(*map(F.lit, known)), place).alias("domain"), _rate(prices, least).alias("rate"))
    return rated.select("*", copies, gaps.alias("gaps"))
