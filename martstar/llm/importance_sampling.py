"""Draws documents that resemble a target corpus, by hashed word features.

Words and pairs of neighbouring words fall into a fixed number of buckets. A
bucket that the target uses more than the documents do adds to a document's
weight; seeded noise turns weights into draws without replacement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.shared import Workspace, in_tasks

#: Lower-cases A-Z and blanks every ASCII byte that is no letter or digit; bytes beyond ASCII stay.
WORD_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Texts are split into words this many bytes at a time.
PIECE_BYTES = 1 << 20
#: Different features counted before they are folded into buckets.
COUNTED_FEATURES = 1 << 20


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about a megabyte."""
    spaced = text.translate(WORD_TABLE)
    start = 0
    while start < len(spaced):
        stop = spaced.find(b" ", start + PIECE_BYTES)
        stop = len(spaced) if stop < 0 else stop
        yield spaced[start:stop].split()
        start = stop


def feature_hashes(text: bytes, longest: int) -> Iterator[list[int]]:
    """CRC-32 of every run of 1 to ``longest`` words joined by one space.

    A run's hash is the seed of the hash of the run that is one word longer.
    """
    open_runs: list[int] = []
    for words in word_lists(text):
        if not words:
            continue
        runs = list(map(crc32, words))
        yield runs
        for size in range(1, longest):
            seeds = open_runs[size - 1 : size] + runs[:-1]
            open_runs[size - 1 : size] = runs[-1:]
            runs = list(map(crc32, words[len(words) - len(seeds) :], map(crc32, repeat(b" "), seeds)))
            yield runs


def _bucket_counts(buckets: int, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        seen: Counter[int] = Counter()

        def fold() -> None:
            at = np.fromiter(seen.keys(), np.int64, len(seen)) % buckets
            np.add.at(total, at, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                for runs in feature_hashes(text.as_py() or b"", longest):
                    seen.update(runs)
                    if len(seen) > COUNTED_FEATURES:
                        fold()
        fold()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = in_tasks(texts.select("text"), _bucket_counts(buckets, longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in counted:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds: 1000 times the logarithm of its share in the target over that in the documents, both smoothed by one, rounded down."""
    buckets, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([floor(1000 * log(float((t + 1) * (all_documents + buckets)) / float((s + 1) * (all_target + buckets)))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
                for k, runs in enumerate(feature_hashes(text.as_py() or b"", longest)):
                    sums[row] += (0 if k % longest else len(runs), len(runs), gains[np.fromiter(runs, np.int64, len(runs)) % len(gains)].sum())
            words, features, gained = sums.T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(gained // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` words or more, likelier the more they resemble ``target``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    A-Z in lower case. Returns one row per input row: doc_id, n_words, n_features
    (runs of 1 to ``longest`` words), weight (mean gain of the features, 0 without
    any), score (weight plus noise made from ``seed`` and doc_id) and rank (1 for
    the highest score; null for documents not drawn). Equal scores go by doc_id.

    A null text has no words, a null doc_id counts as an empty one. Rows that
    repeat a doc_id share its noise and are drawn one by one. Further columns are
    ignored. An empty table gives an empty result; with an empty target all
    features count alike but for how common they are.
    """
    work = Workspace(documents.sparkSession, "importance-sample")
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_features long, weight long"
    weighed = in_tasks(documents.select("doc_id", "text"), _weights(gains, longest), schema)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = work.write(weighed.withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole numbers in a range that the formula bounds: some 100,000 values, whatever the number of
    # documents, and the noise leaves each with a small share of them.
    enough = F.col("n_words") >= least_words
    counts = scored.where(enough).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_higher"), F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("_wanted"))
    equal = Window.partitionBy("score", enough).orderBy("doc_id", "weight", "n_features")
    rank = F.col("_higher") + F.row_number().over(equal)
    ranked = scored.join(F.broadcast(places), "score", "left").withColumn("rank", F.when(enough & (rank <= F.col("_wanted")), rank))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank")
