"""Removes byte passages that occur more than once, by suffix order and longest previous factors.

The suffixes of a corpus cannot be sorted in one place, so they are dealt out by
content: each string of ``length`` bytes belongs to the class of its least core,
the short string inside it whose hash is smallest. Equal strings have the same
least core, so a class holds every copy of its strings. Neighbouring strings
mostly share their core and travel as one stretch of text; stretches that are
equal as a whole are settled by their hashes. Only where a class holds different
stretches, as at the edges of copied passages, are suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import Workspace, in_tasks
from martstar.llm.text_blocks import column_bytes, ragged, span_hashes, text_slices

#: Bytes of text looked at together; longer texts are cut, with an overlap.
BLOCK_BYTES = 1 << 20
_POSITION = np.uint64((1 << 22) - 1)
#: Classes with more different stretches are split into single strings.
CROWDED = 4096
#: Bytes of stretches whose suffixes are sorted together.
SORTED_BYTES = 1 << 20


def stretches(data: np.ndarray, rows_at: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the least core, hash of the whole stretch, first start and number of starts of each run of strings with one least core."""
    starts = ragged(rows_at[:-1], np.maximum(0, np.diff(rows_at) - length + 1))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts
    at = np.arange(len(data) - core + 1)
    cores = span_hashes(data, at, at + core)
    least, size, places = (cores & ~_POSITION) | at.astype(np.uint64), 1, length - core + 1
    while 2 * size <= places:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[starts], least[starts + places - size]) & _POSITION
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(first, len(starts)))
    return cores[least[first].astype(np.int64)], span_hashes(data, starts[first], starts[first] + counts - 1 + length), starts[first], counts


def _stretches(length: int, core: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=BLOCK_BYTES):
            data, rows_at = column_bytes(part.column("text"))
            for cut in range(0, max(1, len(data)), BLOCK_BYTES) if part.num_rows == 1 else [0]:
                piece = data[cut : cut + BLOCK_BYTES + length - 1] if part.num_rows == 1 else data
                cores, whole, starts, counts = stretches(piece, np.array([0, len(piece)]) if part.num_rows == 1 else rows_at, length, core)
                rows = np.searchsorted(rows_at, starts, "right") - 1 if part.num_rows > 1 else np.zeros(len(starts), np.int64)
                ids = part.select(["doc_id", "text_hash"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(cores.view(np.int64)), pa.array(whole.view(np.int64)), *ids.columns, pa.array(starts + cut - rows_at[rows]), pa.array(counts)], ["core", "whole", "doc_id", "text_hash", "start", "n"])

    return run


def _cut_out(length: int) -> Callable:
    """The bytes of the listed stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=BLOCK_BYTES):
            data, rows_at = column_bytes(part.column("text"))
            places = part.column("places")
            rows = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
            core, start, n, crowded = (c.to_numpy(zero_copy_only=False) for c in places.flatten().flatten())
            ids = part.select(["doc_id", "text_hash"]).take(pa.array(rows))
            sizes = n + length - 1
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            taken = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[ragged(rows_at[rows] + start, sizes)])])
            yield pa.RecordBatch.from_arrays([pa.array(core), *ids.columns, pa.array(start), pa.array(n), pa.array(crowded), taken], ["core", "doc_id", "text_hash", "start", "n", "crowded", "stretch"])

    return run


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at ``starts`` in the order of their first ``length`` bytes, by doubling the bytes compared."""
    ranks, size = data.astype(np.uint64), 1
    while 2 * size <= length:
        # Up to eight bytes are their own rank; longer ones are numbered to leave room for a second half.
        if size >= 8:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        ranks = (ranks[:-size] << np.uint64(min(32, 8 * size))) | ranks[size:]
        size *= 2
    if size >= 8:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    return np.unique((ranks[starts] << np.uint64(32)) | ranks[starts + length - size], return_inverse=True)[1]


def previous_factors(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes have an earlier match of full length, and which a later one.

    ``ranks`` are in text order. In suffix order, ties in text order, the previous
    and next smaller positions that match in full are neighbours.
    """
    order = np.argsort(ranks, kind="stable")
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier, later = np.zeros((2, len(ranks)), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _matches(length: int, keep_first: bool) -> Callable:
    """Runs of strings with another copy in their class. Rows come by class, then in the order of documents."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        keys = rows.select(["core", "doc_id", "text_hash", "start"]).to_pydict()
        seen = list(zip(*keys.values()))
        rows = rows.take(pa.array([k for k, key in enumerate(seen) if not k or key != seen[k - 1]], pa.int64()))
        data, at = _binary_bytes(rows.column("stretch"))
        n = rows.column("n").to_numpy()
        starts = ragged(at[:-1], n)
        earlier, later = previous_factors(suffix_ranks(data, starts, length))
        found = earlier if keep_first else earlier | later
        row = np.repeat(np.arange(len(n)), n)
        place = starts - at[row]
        first = found & np.append(True, ~found[:-1] | (row[1:] != row[:-1]))
        last = found & np.append(~found[1:] | (row[1:] != row[:-1]), True)
        ids = rows.select(["doc_id", "text_hash"]).take(pa.array(row[first])).combine_chunks()
        offset = rows.column("start").to_numpy()[row[first]]
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in ids.columns), pa.array(place[first] + offset), pa.array(place[last] - place[first] + 1)], ["doc_id", "text_hash", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for part in text_slices(batches, "stretch", SORTED_BYTES):
            cores = part.column("core").to_numpy()
            # What came before is complete up to the last change of class.
            new = np.flatnonzero(cores[1:] != cores[:-1]) + 1
            if waiting and waiting[-1].column("core")[-1].as_py() != cores[0]:
                new = np.append(0, new)
            if len(new):
                whole = [*waiting, part.slice(0, int(new[-1]))]
                yield compared(pa.Table.from_batches(whole))
                waiting = []
            waiting.append(part.slice(int(new[-1]) if len(new) else 0))
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    return run


def _binary_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after the other, and where each starts."""
    values = column.cast(pa.large_binary()).combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _single_strings(length: int) -> Callable:
    """Every string of a stretch as a stretch of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "stretch", BLOCK_BYTES):
            data, at = _binary_bytes(pa.chunked_array([part.column("stretch")]))
            n = part.column("n").to_numpy()
            row, starts = np.repeat(np.arange(len(n)), n), ragged(at[:-1], n)
            taken = part.select(["core", "doc_id", "text_hash"]).take(pa.array(row)).columns
            place = starts - at[row] + part.column("start").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([taken[0], pa.array(span_hashes(data, starts, starts + length).view(np.int64)), *taken[1:], pa.array(place), pa.array(np.ones(len(row), np.int64))], ["core", "whole", "doc_id", "text_hash", "start", "n"])

    return run


def _stretch_counts(places: DataFrame) -> DataFrame:
    """The first place and the number of copies of each different stretch."""
    return places.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "n")).alias("first"))


def _copied(places: DataFrame, counts: DataFrame, keep_first: bool) -> DataFrame:
    """Places of stretches that occur again as a whole, without the first place if that is kept."""
    copied = places.join(counts.where("copies > 1").select("core", "whole", "first"), ["core", "whole"])
    if keep_first:
        copied = copied.where(~F.struct("doc_id", "text_hash", "start", "n").eqNullSafe(F.col("first")))
    return copied.select("doc_id", "text_hash", "start", "n")


def _kept(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=BLOCK_BYTES):
            data, rows_at = column_bytes(part.column("text"))
            ranges = part.column("ranges")
            rows = np.repeat(np.arange(part.num_rows), np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            start, n = (c.to_numpy(zero_copy_only=False) for c in ranges.flatten().flatten())
            covered = np.zeros(len(data) + 1, np.int64)
            np.add.at(covered, rows_at[rows] + start, 1)
            np.add.at(covered, rows_at[rows] + start + n + length - 1, -1)
            removed = np.cumsum(covered)[:-1] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[rows_at] = True
            before, after = np.append(False, removed), np.append(removed, False)
            firsts = np.flatnonzero(after & (~before | edge))
            lasts = np.flatnonzero(before & (~after | edge))
            row = np.searchsorted(rows_at, firsts, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(firsts - rows_at[row]), pa.array(lasts - rows_at[row])], ["start", "end"])
            kept_at = np.append(0, np.cumsum(~removed))[rows_at].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(kept_at), pa.py_buffer(data[~removed])])
            spans_at = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(rows_at)), kept, pa.ListArray.from_arrays(spans_at, spans)], ["doc_id", "n_bytes", "kept", "removed"])

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Cuts every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are compared as UTF-8 bytes; strings never cross documents, may overlap
    and are judged on the input. With ``keep_first`` the first copy of each string
    stays, by doc_id and place; without it all copies go. Returns one row per
    input row: doc_id, n_bytes, kept (the remaining bytes, which may split a
    character) and removed (start and end of every removed run, end exclusive).

    A null text counts as empty. Rows that repeat doc_id and text count as copies
    of each other, and are all kept or all cut alike; a null doc_id comes first.
    Further columns are ignored; an empty table gives an empty result.
    """
    core = max(1, length // 4)
    work = Workspace(documents.sparkSession, "repeated-passages")
    id_type = dict(documents.dtypes)["doc_id"]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    place = f"doc_id {id_type}, text_hash long, start long, n long"
    places = work.write(in_tasks(texts, _stretches(length, core), f"core long, whole long, {place}"), "stretches")
    again = places.groupBy("core").count().where("count > 1").select("core")
    shared = work.write(places.join(again, "core"), "shared")

    counts = work.write(_stretch_counts(shared), "counts")
    several = counts.groupBy("core").agg(F.count("*").alias("different")).where("different > 1")
    unlike = counts.join(several, "core").select("first.*", F.struct("core", "first.start", "first.n", (F.col("different") > CROWDED).alias("crowded")).alias("place"))
    unlike = unlike.groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places"))
    cut = in_tasks(_with_texts(texts, unlike, "inner").select("doc_id", "text_hash", "text", "places"), _cut_out(length), f"core long, {place}, crowded boolean, stretch binary")
    cut = work.write(cut, "unlike")
    ordered = cut.where("not crowded").select("core", "doc_id", "text_hash", "start", "n", "stretch").repartition("core").sortWithinPartitions("core", "doc_id", "text_hash", "start")
    single = in_tasks(cut.where("crowded"), _single_strings(length), f"core long, whole long, {place}")

    found = _copied(shared, counts, keep_first).union(in_tasks(ordered, _matches(length, keep_first), place)).union(_copied(single, _stretch_counts(single), keep_first))
    ranges = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return in_tasks(_with_texts(texts, ranges, "left").select("doc_id", "text", "ranges"), _kept(length), f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def _with_texts(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts with what was found in them, also where doc_id is null."""
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col(found.columns[-1]))
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), how)
