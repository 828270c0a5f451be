"""Document fingerprints that survive edits.

A random walk reads a text's characters, staying or moving on by shared random
bits, and so spreads the text over about twice its length. After an edit two walks soon
fall into step again: texts at a small edit distance end at a small Hamming
distance. A fingerprint samples places of that walk; which places depends on
the length alone, and hardly changes with it. Bands of the sample propose similar
documents and the whole fingerprints confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.components import connected_components
from martstar.llm.shared import Workspace, in_tasks
from martstar.llm.text_blocks import U64, column_bytes, mixed, text_slices

PLACES = 128
#: Steps after which the shared random bits repeat.
PERIOD = 8192
#: Texts for which a step side by side costs less than one after the other.
SIDE_BY_SIDE = 48
#: Places of a band, and how often all places are dealt out to bands.
BAND_PLACES, PERMUTATIONS = 8, 4
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=1)
def _walk_bits() -> tuple[np.ndarray, bytes]:
    """Whether the walk moves on, by step and character class, and in how many steps it will have. The same for every text, over and over."""
    bits = np.random.default_rng(9).integers(0, 2, (PERIOD, 256), dtype=np.uint8)
    bits[-1] = 1
    ahead = np.ones_like(bits)
    for step in range(PERIOD - 2, -1, -1):
        ahead[step] = np.where(bits[step], 1, ahead[step + 1] + 1)
    return bits, ahead.tobytes()


def _sampled_places(lengths: np.ndarray) -> np.ndarray:
    """A place below each length for each sample, uniform, that stays when the length changes a little (a jump hash)."""
    keys = np.broadcast_to(mixed(np.arange(1, PLACES + 1, dtype=np.uint64)), (len(lengths), PLACES)).copy()
    place, jump = np.zeros(keys.shape, np.int64), np.zeros(keys.shape, np.int64)
    limit = np.broadcast_to(np.maximum(1, lengths)[:, None], keys.shape)
    while (moving := jump < limit).any():
        place = np.where(moving, jump, place)
        keys = keys * U64(2862933555777941757) + U64(1)
        jump = np.where(moving, ((place + 1) * (2.0**31 / ((keys >> U64(33)).astype(np.float64) + 1))).astype(np.int64), jump)
    return place


def _walk_alone(classes: np.ndarray, step: int, places: np.ndarray) -> np.ndarray:
    """What a walk that comes to the first of ``classes`` at ``step`` sees at later steps."""
    ahead, left = _walk_bits()[1], []
    for seen in classes.tobytes():
        step += ahead[step % PERIOD << 8 | seen]
        left.append(step)
    return classes[np.minimum(np.searchsorted(np.array(left), places, "right"), len(classes) - 1)]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 128 values from 0 to 15 for each text. An empty text has zeros.

    A walk lasts two steps for each character; where it comes to the end early,
    it stays there. It never starts anew, so that it can fall into step again
    after an edit and stay so to the end. Texts are walked side by side while
    there are many, and the longest ones go on alone.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros((len(texts), PLACES), np.uint8)
    classes = (mixed(points.astype(np.uint64)) >> U64(56)).astype(np.uint8)
    order = np.argsort(-sizes, kind="stable")
    steps, ends = 2 * sizes[order], np.cumsum(sizes)[order]
    at, last = ends - sizes[order], ends - 1
    together = int(steps[SIDE_BY_SIDE]) if len(texts) > SIDE_BY_SIDE else 0
    place = _sampled_places(2 * sizes)[order]
    found = np.zeros(place.shape, np.uint8)
    if together:
        bits, walked = _walk_bits()[0], []
        active = len(order) - np.searchsorted(steps[::-1], np.arange(together), "right")
        for step, n in enumerate(active.tolist()):
            seen = classes[at[:n]]
            walked.append(seen)
            at[:n] = np.minimum(at[:n] + bits[step % PERIOD][seen], last[:n])
        walked_at = np.cumsum(active) - active
        lane, k = np.nonzero((place < together) & (steps > 0)[:, None])
        found[lane, k] = np.concatenate(walked)[walked_at[place[lane, k]] + lane]
    for lane in np.flatnonzero(steps > together):
        later = place[lane] >= together
        found[lane, later] = _walk_alone(classes[at[lane] : ends[lane]], together, place[lane, later])
    out = np.empty_like(found)
    out[order] = found & 15
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of places at which two rows of fingerprints agree."""
    return (a == b).mean(1)


def _as_text(found: np.ndarray) -> pa.Array:
    data = DIGITS[found].tobytes()
    return pa.array([data[k : k + PLACES].decode() for k in range(0, len(data), PLACES)], pa.string())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order; the row after a document, or a look ahead into the next bucket, is its next document."""
    held = None
    for part in text_slices(batches):
        table = pa.Table.from_batches([part])
        if held is not None:
            table = pa.concat_tables([held, table])
        held = table.slice(table.num_rows - 1)
        bucket, ahead = table.column("bucket").to_numpy(), table.column("ahead").to_numpy()
        texts = [t or "" for t in table.column("text").to_pylist()]
        own = np.flatnonzero(~ahead[:-1] & (bucket[:-1] == bucket[1:]))
        if not len(own):
            continue
        edited = [(t := texts[k])[: len(t) - len(t) // 4] + texts[k + 1][: len(t) // 4] for k in own]
        found = fingerprints(texts)
        changed = fingerprints(edited)
        yield pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").take(pa.array(own)).combine_chunks(), pa.array([len(texts[k]) for k in own], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                _as_text(found[own]), _as_text(changed), pa.array(likeness(found[own], changed)), pa.array(likeness(found[own], found[own + 1])),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def _bucket(place: str, edges: list[int], first: int = 0) -> Column:
    """The number of ``edges`` up to the value, as a tree of comparisons."""
    if not edges:
        return F.lit(first)
    middle = len(edges) // 2
    return F.when(F.col(place) < edges[middle], _bucket(place, edges[:middle], first)).otherwise(_bucket(place, edges[middle + 1 :], first + middle + 1))


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text, of an edited copy, and how alike they are.

    The edited copy has the last quarter of the text's characters replaced by as
    many from the start of the next document by doc_id (all it has, if fewer;
    the last document is followed by the first). Returns one row per input row:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited copy and to the next
    document, 0 to 1).

    doc_id must be a whole number. Documents are dealt to buckets of neighbouring
    ids, each of which also gets the first document of the next bucket, so texts are
    shuffled once and sorted in parts. Null texts count as empty; a null doc_id comes
    first; rows of equal doc_id follow each other by text. A single document is
    its own next. Further columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.agg(F.percentile_approx("place", [k / (4 * parts) for k in range(1, 4 * parts)])).first()[0] or []
    rows = rows.withColumn("bucket", _bucket("place", sorted(set(edges))))
    firsts = rows.groupBy("bucket").agg(F.min("place").alias("place")).orderBy("bucket").collect()
    before = {r["place"]: firsts[k - 1]["bucket"] for k, r in enumerate(firsts)}
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("ahead"))
    if before:
        previous = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("place"))
        also = F.array(own, F.struct(previous.alias("bucket"), F.lit(True).alias("ahead")))
        rows = rows.withColumn("to", F.explode(F.when(F.col("place").isin(list(before)), also).otherwise(F.array(own))))
    else:
        rows = rows.withColumn("to", own)
    rows = rows.select("doc_id", "text", "place", "to.bucket", "to.ahead").repartition(parts, "bucket").sortWithinPartitions("bucket", "ahead", "place", F.length("text"), "text")
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_tasks(rows.drop("place"), _compare, schema)


def _bands() -> np.ndarray:
    """The places of each band: every permutation of the places is dealt out to bands that have none in common."""
    rng = np.random.default_rng(13)
    return np.concatenate([rng.permutation(PLACES).reshape(-1, BAND_PLACES) for _ in range(PERMUTATIONS)])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, keys) from (id, fingerprint): a hash of each band's values, whose last byte is the band's number."""
    bands = _bands()
    for batch in batches:
        digits = column_bytes(batch.column("fingerprint"))[0].reshape(-1, PLACES)
        keys = np.empty((len(digits), len(bands)), np.uint64)
        for k, places in enumerate(bands):
            keys[:, k] = mixed(np.ascontiguousarray(digits[:, places]).view(np.uint64)[:, 0]) & ~U64(255) | U64(k)
        at = np.arange(len(digits) + 1, dtype=np.int32) * len(bands)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(at, keys.reshape(-1).view(np.int64))], ["id", "keys"])


def _places_as_bits(marked: np.ndarray) -> np.ndarray:
    """Rows of 128 truth values as two 64-bit numbers each."""
    return np.packbits(marked, axis=-1).view(np.uint64)


def _tie(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row tied to each row, after tying rows ``a`` to rows ``b``."""
    while (apart := roots[a] != roots[b]).any():
        x, y = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (further := roots[roots]).tobytes() != roots.tobytes():
            roots = further
    return roots


def _links(most: int):
    """(id, root, n) from buckets (key, id, size, fingerprint) sorted by key.

    All pairs of a bucket are compared; those that differ at up to ``most``
    places are linked, in the first band that they share only. ``n`` counts an entry's
    links, and ``root`` ties together what is linked, so no pair becomes a row.
    """
    masks = np.zeros((PERMUTATIONS * PLACES // BAND_PLACES, PLACES), bool)
    np.put_along_axis(masks, _bands(), True, 1)
    masks = _places_as_bits(masks)

    def compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        key, size = table.column("key").to_numpy(), table.column("size").to_numpy()
        band = key & 255
        digits = column_bytes(table.column("fingerprint"))[0].reshape(-1, PLACES)
        values = np.where(digits > 57, digits - 87, digits - 48)
        planes = np.stack([_places_as_bits(values >> k & 1) for k in range(4)], 1)
        at, roots, n = np.arange(len(key)), np.arange(len(key)), np.zeros(len(key), np.int64)
        for ahead in range(1, len(key)):
            at = at[: np.searchsorted(at, len(key) - ahead)]
            at = at[key[at] == key[at + ahead]]
            if not len(at):
                break
            apart = np.bitwise_or.reduce(planes[at] ^ planes[at + ahead], 1)
            alike = np.bitwise_count(apart).sum(1) <= most
            a, apart = at[alike], apart[alike]
            a = a[((apart[:, None] & masks) == 0).all(2).argmax(1) == band[a]]
            n[a] += size[a + ahead]
            n[a + ahead] += size[a]
            roots = _tie(roots, a, a + ahead)
        linked = pa.array(np.flatnonzero(n))
        ids = table.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(linked), ids.take(pa.array(roots[n > 0])), pa.array(n[n > 0])], ["id", "root", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column("key").to_numpy()
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))
            if last or held and held[0].column("key")[0].as_py() != key[0]:
                if held or last:
                    yield compared([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield compared(held)

    return run


def similar_fingerprints(found: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, group_id, n_links): how many other documents have a fingerprint alike, and the smallest doc_id of all that such links tie together.

    ``found`` has doc_id and fingerprint; rows without a doc_id are left out.
    Two fingerprints are alike when they agree at a share of at least ``least``
    of their places, which cannot be under 0.8: the bands miss fewer than one in
    100,000 pairs there, and fewer still above.

    Equal fingerprints form one class first, so copies cost nothing further. All
    classes that share a band are compared: many that differ, but share bands,
    cost the square of their number in time, not in rows.
    """
    if least < 0.8:
        raise ValueError("fingerprints can be searched for a likeness of 0.8 and more")
    work = Workspace(found.sparkSession, "similar-fingerprints")
    kind = dict(found.dtypes)["doc_id"]
    members = found.where("doc_id is not null").select("doc_id", "fingerprint").distinct()
    classes = work.write(members.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("size")), "classes")
    entries = in_tasks(classes.select("id", "fingerprint"), _band_keys, f"id {kind}, keys array<long>").select("id", F.explode("keys").alias("key"))
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").select("id", "key")
    buckets = shared.join(classes, "id").select("key", "id", "size", "fingerprint").repartition("key").sortWithinPartitions("key")
    links = work.write(in_tasks(buckets, _links(int(PLACES * (1 - least) + 1e-9)), f"id {kind}, root {kind}, n long"), "links")
    groups = links.select("id", F.col("root").alias("component")).limit(0)
    if not links.isEmpty():
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    classes = classes.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(groups, "id", "left")
    classes = classes.select("fingerprint", F.coalesce("component", "id").alias("group_id"), (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return members.join(classes, "fingerprint").groupBy("doc_id").agg(F.min("group_id").alias("group_id"), F.sum("n_links").alias("n_links"))
