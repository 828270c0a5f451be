"""Near-duplicate documents by min-max hashing of word shingles.

Every hash function is evaluated once per shingle and gives two signature
values, the smallest and the largest hash, each equal between two documents
with the probability of their Jaccard similarity. Bands of two functions (four
values) propose candidates, and the full shingle sets of a candidate pair
decide. With 40 bands a pair at similarity 0.75 stays unseen with a
probability of about 1e-6 (1e-5 for sets of a few shingles).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.components import connected_components
from martstar.llm.shared import Workspace, in_tasks
from martstar.llm.text_blocks import U64, Words, first_of_each, mixed, row_sums, text_slices

SHINGLE_WORDS = 5
BANDS = 40
PERCENT = 75
#: Hash functions behind a sketch (each gives two bits), and the most bits in which two texts at similarity 0.75 differ but once in a million pairs (an eighth on average).
SKETCH, SKETCH_DISTANCE = 64, 36
#: The same for the fine sketches of the few texts that the coarse ones can't tell from links: texts below a similarity of 0.68 seldom pass.
FINE_SKETCH, FINE_SKETCH_DISTANCE = 1024, 331
#: Rounds in which classes are compared with one other per bucket, before all that are left apart are compared with each other.
STAR_ROUNDS = 3


def _signatures(bands: int, sketched: int = SKETCH):
    """Rows of (doc_id, n_shingles, set_high, set_low, sketch, bands) from (doc_id, text); the sketch has a bit of each value of the first ``sketched`` functions."""
    functions = max(2 * bands, sketched)
    seeds = np.random.default_rng(20).integers(0, 2**64, functions, dtype=np.uint64)
    flips, factors = seeds.astype(np.uint32), (seeds >> U64(32)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, rows, _ = Words(part.column("text")).windows(SHINGLE_WORDS, whole_short=True)
            at = np.searchsorted(rows, np.arange(part.num_rows + 1))
            distinct = first_of_each(hashes, rows)
            sizes = row_sums(distinct, at)
            sums = [row_sums(np.where(distinct, mixed(hashes * U64(k)), U64(0)), at) for k in (3, 5)]
            filled = np.flatnonzero(sizes)
            keys = np.zeros((len(filled), bands), np.uint64)
            sketch = np.zeros((part.num_rows, sketched // 32), np.uint64)
            short = hashes.astype(np.uint32)
            for k in range(functions if len(filled) else 0):
                values = (short ^ flips[k]) * factors[k]
                for half, reduce in enumerate((np.minimum, np.maximum)):
                    value = mixed(reduce.reduceat(values, at[filled]) + U64(k << 33))
                    if k < 2 * bands:
                        keys[:, k // 2] = mixed(keys[:, k // 2] * U64(31) + value)
                    if k < sketched:
                        sketch[filled, k // 64 * 2 + half] |= (value & U64(1)) << U64(k % 64)
            ends = np.zeros(part.num_rows + 1, np.int32)
            ends[1:] = np.cumsum(np.where(sizes > 0, bands, 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.array([*sketch.view(np.int64)], pa.list_(pa.int64())), pa.ListArray.from_arrays(ends, keys.reshape(-1).view(np.int64))],
                ["doc_id", "n_shingles", "set_high", "set_low", "sketch", "bands"],
            )

    return run


def _confirmed(percent: int):
    """The pairs (a, b, text_a, text_b) whose full shingle sets are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for y in text_slices(batches, "text_a") for x in text_slices(iter([y]), "text_b")):
            sets = []
            for name in ("text_a", "text_b"):
                hashes, rows, _ = Words(part.column(name)).windows(SHINGLE_WORDS, whole_short=True)
                distinct = first_of_each(hashes, rows)
                sets.append((hashes[distinct], rows[distinct]))
            sizes = [np.bincount(rows, minlength=part.num_rows) for _, rows in sets]
            hashes, rows = (np.concatenate(x) for x in zip(*sets))
            shared = np.bincount(rows[~first_of_each(hashes, rows)], minlength=part.num_rows)
            alike = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
            yield part.select(["a", "b"]).filter(pa.array(alike & (shared > 0)))

    return run


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that hold on the full texts."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kinds = dict(pairs.dtypes)
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return in_tasks(both, _confirmed(percent), f"a {kinds['a']}, b {kinds['b']}")


def _close(x: str, y: str, percent: int) -> Column:
    """Whether sizes allow the similarity and sketches make it likely."""
    sizes = f"100 * least({x}.size, {y}.size) >= {percent} * greatest({x}.size, {y}.size)"
    return F.expr(f"{sizes} and bit_count({x}.high ^ {y}.high) + bit_count({x}.low ^ {y}.low) <= {SKETCH_DISTANCE}")


def _closer() -> Column:
    """Whether fine sketches make the similarity likely, asked in the first bucket that two entries share."""
    apart = " + ".join(f"bit_count(x.sketch[{k}] ^ y.sketch[{k}])" for k in range(FINE_SKETCH // 32))
    return F.expr(f"{apart} <= {FINE_SKETCH_DISTANCE} and array_intersect(x.bands, y.bands)[0] = x.key")


def _unsettled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries, with their component so far, of buckets that hold more than one component."""
    labelled = buckets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return labelled.join(several.select("key"), "key")


def _joined(labels: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """The components after adding ``links``."""
    return labels if links.isEmpty() else connected_components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links), work)


def near_duplicates(documents: DataFrame, bands: int = BANDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are linked by chains of similar texts.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Two documents are linked when 100 * |intersection| >= percent * |union| of
    their sets of five-word shingles. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept
    (doc_id = component_id).

    Texts with equal sets form one class first, so that copies cost nothing
    further. In each of three rounds every class is compared with one other of its
    bucket. Classes of the same bucket that are still apart then get finer
    sketches, and each pair of them whose sketches are close is compared once.
    No pair within a settled group is ever listed.

    A null or blank text has no shingles and is linked with nothing; a shorter
    text than five words is one shingle. Repeated rows give repeated results. A
    row without doc_id stands alone (component_id null, kept true). Further
    columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    documents = documents.select("doc_id", "text")
    kind = dict(documents.dtypes)["doc_id"]
    signature = f"doc_id {kind}, n_shingles long, set_high long, set_low long, sketch array<long>, bands array<long>"
    marks = work.write(in_tasks(documents, _signatures(bands), signature), "signatures")
    sets = marks.where("n_shingles > 0 and doc_id is not null")
    classes = sets.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("class"))
    members = work.write(sets.select("doc_id", "set_high", "set_low", "n_shingles").join(classes, ["set_high", "set_low"]).select("doc_id", "class"), "members").distinct()
    firsts = sets.join(members.where("doc_id = class").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    size_and_sketch = (F.col("n_shingles").alias("size"), F.col("sketch")[0].alias("high"), F.col("sketch")[1].alias("low"))
    entries = firsts.select(F.col("doc_id").alias("id"), *size_and_sketch, F.explode("bands").alias("key"))
    buckets = work.write(entries.join(entries.groupBy("key").count().where("count > 1").drop("count"), "key"), "buckets")
    texts = documents.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    texts = work.write(texts, "texts")

    labels = buckets.select("id", F.col("id").alias("component")).limit(0)
    for turn in range(STAR_ROUNDS):
        apart = _unsettled(buckets, labels)
        hubs = apart.groupBy("key").agg(F.min_by(F.struct("id", "size", "high", "low", "component"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("hub"))
        pairs = apart.alias("x").join(hubs, "key").where("x.component <> hub.component").where(_close("x", "hub", percent))
        pairs = pairs.select(F.col("x.id").alias("a"), F.col("hub.id").alias("b"))
        pairs = pairs.distinct() if turn else pairs.groupBy("a").agg(F.min("b").alias("b"))
        labels = _joined(labels, work.write(_links(pairs, texts, percent), "links-to-hubs"), work)

    apart = _unsettled(buckets, labels)
    parts = apart.groupBy("key", "component").count()
    largest = parts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = work.write(apart.join(largest, "key"), "unsettled")
    unsettled_texts = texts.join(apart.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    fine = work.write(in_tasks(unsettled_texts, _signatures(bands, FINE_SKETCH), signature), "fine-signatures")
    apart = apart.join(fine.select(F.col("doc_id").alias("id"), "sketch", "bands"), "id")
    pairs = apart.where("component <> main").alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key")) & F.expr("y.component = y.main or x.component < y.component") & _close("x", "y", percent) & _closer())
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    labels = _joined(labels, work.write(_links(pairs, texts, percent), "links-within-buckets"), work)

    groups = members.join(labels, F.col("class") == F.col("id"), "left").select("doc_id", F.coalesce("component", "class").alias("component_id"))
    return marks.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
