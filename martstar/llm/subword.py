"""SentencePiece encoding with seeded merge-dropout, and its exact inverse.

The pieces and their order come from a BPE model file with byte fallback. While
a word is merged, each candidate merge is skipped when a keyed hash of the
word and of the spans to join falls under the dropout rate. The same seed gives
the same pieces again; another seed, or another place in a text, gives
others, and all of them decode to the very same text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks
from martstar.llm.text_blocks import BLOCK_BYTES, U64, column_bytes, mixed, ragged, row_sums, span_hashes, text_slices

SPACE = "▁"
UNKNOWN = 1 << 20
NEVER = np.int32(2**31 - 1)
#: Words longer than this are merged one by one with a queue, others side by side.
LONG_WORD = 48


def read_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """The pieces of a SentencePiece BPE model and their scores, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size()))


class Vocabulary:
    """Lookup tables of a list of pieces: characters, joins of two pieces, and the bytes of each piece."""

    def __init__(self, scored: tuple[tuple[str, float], ...]):
        pieces = [p for p, _ in scored]
        self.first_byte = pieces.index("<0x00>")
        normal = range(self.first_byte + 256, len(pieces))
        self.ids = {pieces[k]: k for k in normal}
        self.longest = max(map(len, self.ids), default=0)
        self.characters = np.full(0x110000, UNKNOWN, np.int32)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = k
        self.characters[ord(" ")], self.characters[ord(SPACE)] = self.ids.get(SPACE, UNKNOWN), UNKNOWN
        joins = {(self.ids[p[:i]], self.ids[p[i:]]): k for p, k in self.ids.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids}
        # A join is known by the rank of its piece's score; pieces of equal score share a rank, and the leftmost goes first.
        _, ranks, counts = np.unique([-score for _, score in scored], return_inverse=True, return_counts=True)
        self.piece_of = np.full(len(counts), -1, np.int32)
        self.piece_of[ranks] = np.where(counts[ranks] == 1, np.arange(len(ranks)), -1)
        self.pieces, self.ranks = joins, ranks
        self.bits = U64(64 - max(4, (4 * len(joins)).bit_length()))
        self.keys, self.joined = np.full(1 << int(U64(64) - self.bits), -1, np.int64), np.full(1 << int(U64(64) - self.bits), NEVER, np.int32)
        self.probes = 1
        for (a, b), k in joins.items():
            at, tries = int(self._slot(np.array([a << 32 | b]))[0]), 1
            while self.keys[at] >= 0:
                at, tries = (at + 1) % len(self.keys), tries + 1
            self.keys[at], self.joined[at], self.probes = a << 32 | b, ranks[k], max(self.probes, tries)
        raw = [bytes([k - self.first_byte]) if self.first_byte <= k < self.first_byte + 256 else p.replace(SPACE, " ").encode() if k in normal else b"" for k, p in enumerate(pieces)]
        self.bytes, self.sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])
        self.bytes_at = np.cumsum(self.sizes) - self.sizes

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * U64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that two neighbours make, NEVER where there is none. Lower ranks merge first."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.joined[at], NEVER)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for k in range(1, self.probes):
            if not len(open_):
                break
            at = (self._slot(keys[open_]) + k) % len(self.keys)
            out[open_] = np.where(self.keys[at] == keys[open_], self.joined[at], NEVER)
            open_ = open_[(self.keys[at] != keys[open_]) & (self.keys[at] >= 0)]
        return out


@lru_cache(maxsize=2)
def _vocabulary(pieces: tuple[tuple[str, float], ...]) -> Vocabulary:
    return Vocabulary(pieces)


def _skipped(keys: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge of characters start:middle and middle:end of the words ``keys`` is skipped."""
    if not dropout:
        return np.zeros(len(keys), bool)
    spans = start.astype(np.uint64) * U64(0x100000001B3) + middle.astype(np.uint64) * U64(0x1000193) + end.astype(np.uint64)
    return (mixed(keys + mixed(spans)) >> U64(11)).astype(np.float64) < dropout * 2.0**53


def _merge_one(symbols: np.ndarray, key: np.uint64, vocabulary: Vocabulary, dropout: float) -> list[int]:
    """The merged symbols of one word, from a queue of candidates: best piece first, then leftmost."""
    n = len(symbols)
    pieces, ends, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(starts: list[int]) -> None:
        spans = [(s, ends[s], ends[ends[s]], vocabulary.pieces.get((pieces[s], pieces[ends[s]]))) for s in starts if s >= 0 and ends[s] < n]
        spans = [x for x in spans if x[3] is not None]
        if spans:
            a, b, c, _ = (np.array(v) for v in zip(*spans))
            for (s, m, e, piece), skip in zip(spans, _skipped(np.full(len(a), key), a, b, c, dropout)):
                if not skip:
                    heapq.heappush(queue, (int(vocabulary.ranks[piece]), s, m, e, piece))

    offer(list(range(n)))
    alive = [True] * n
    while queue:
        _, s, m, e, piece = heapq.heappop(queue)
        if not (alive[s] and ends[s] == m and m < n and alive[m] and ends[m] == e):
            continue
        pieces[s], ends[s], alive[m] = piece, e, False
        if e < n:
            before[e] = s
        offer([before[s], s])
    return [p for p, a in zip(pieces, alive) if a]


def _merge_many(symbols: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Merges words of one length side by side: a row each, and in every round each word's best candidate. Returns symbols and their number."""
    n, width = symbols.shape
    merged, counts, index = symbols.copy(), np.full(n, width), np.arange(n)
    places = np.tile(np.arange(width + 1, dtype=np.int16), (n, 1))
    ranks = np.full((n, width), NEVER, np.int32)
    columns = np.arange(width)

    def rank(rows: np.ndarray, at: np.ndarray) -> None:
        found = vocabulary.join(symbols[rows, at], symbols[rows, at + 1])
        some = np.flatnonzero(found != NEVER)
        r, a = rows[some], at[some]
        found[some[_skipped(keys[r], places[r, a], places[r, a + 1], places[r, a + 2], dropout)]] = NEVER
        ranks[rows, at] = found

    rank(np.repeat(index, width - 1), np.tile(columns[:-1], n))
    left = counts.copy()
    while len(index):
        at = ranks.argmin(1)
        best = ranks[np.arange(len(index)), at]
        done = best == NEVER
        if done.any():
            merged[index[done], : symbols.shape[1]], counts[index[done]] = symbols[done], left[done]
            index, symbols, ranks, places, keys, left, at, best = (x[~done] for x in (index, symbols, ranks, places, keys, left, at, best))
            if not len(index):
                break
        rows = np.arange(len(index))
        pieces = vocabulary.piece_of[best]
        for k in np.flatnonzero(pieces < 0):
            pieces[k] = vocabulary.pieces[symbols[k, at[k]], symbols[k, at[k] + 1]]
        later = columns[: symbols.shape[1]] > at[:, None]
        np.copyto(places[:, :-1], places[:, 1:], where=later)
        np.copyto(symbols[:, :-1], symbols[:, 1:], where=later[:, :-1])
        np.copyto(ranks[:, :-1], ranks[:, 1:], where=later[:, :-1])
        symbols[rows, at] = pieces
        left -= 1
        ranks[rows, left - 1] = NEVER
        for near in (at - 1, at):
            inner = np.flatnonzero((near >= 0) & (near + 1 < left))
            rank(inner, near[inner])
    return merged, counts


def _characters(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some words, which of them begin a character, the characters, and how many each word has."""
    raw = data[ragged(starts, sizes)]
    heads = (raw & 0xC0) != 0x80
    return raw, heads, np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), row_sums(heads, np.append(0, np.cumsum(sizes)))


def _possible_merges(points: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, start, middle, end) of every merge that some order of merging can come to, sorted by word."""
    ends = np.cumsum(lengths)
    words = np.repeat(np.arange(len(lengths)), lengths)
    room = ends[words] - np.arange(len(points))
    pieces, found = {1: vocabulary.characters[points]}, [np.zeros((3, 0), np.int64)]
    there = {1: np.flatnonzero(pieces[1] != UNKNOWN)}
    for size in range(2, min(vocabulary.longest, int(lengths.max(initial=0))) + 1):
        pieces[size] = np.full(len(points), UNKNOWN, np.int32)
        for left in range(1, size):
            at = there[left] if len(there[left]) < len(there[size - left]) else there[size - left] - left
            at = at[(at >= 0) & (room[at] >= size)]
            at = at[(pieces[left][at] != UNKNOWN) & (pieces[size - left][at + left] != UNKNOWN)]
            ranks = vocabulary.join(pieces[left][at], pieces[size - left][at + left])
            at, ranks = at[ranks != NEVER], ranks[ranks != NEVER]
            joined = vocabulary.piece_of[ranks]
            for k in np.flatnonzero(joined < 0):
                joined[k] = vocabulary.pieces[pieces[left][at[k]], pieces[size - left][at[k] + left]]
            pieces[size][at] = joined
            found.append(np.stack([at, at + left, at + size]))
        there[size] = np.flatnonzero(pieces[size] != UNKNOWN)
    start, middle, end = np.concatenate(found, 1)
    order = np.argsort(start, kind="stable")
    start, middle, end = start[order], middle[order], end[order]
    word = words[start]
    first = (ends - lengths)[word]
    return word, start - first, middle - first, end - first


def _alike(words: np.ndarray, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary, dropout: float, at_once: int) -> np.ndarray:
    """The same number for equal words of which the same merges are skipped: these need to be merged once only."""
    _, one, which = np.unique(words, return_index=True, return_inverse=True)
    word, start, middle, end = _possible_merges(*_characters(data, starts[one], sizes[one])[2:], vocabulary)
    counts = np.bincount(word, minlength=len(one))
    at, marks = np.cumsum(counts) - counts, mixed(np.arange(1, len(word) + 1, dtype=np.uint64))
    out = words.copy()
    for some in np.array_split(np.arange(len(words)), 1 + int(counts[which].sum()) // at_once):
        n = counts[which[some]]
        merges = ragged(at[which[some]], n)
        skipped = _skipped(np.repeat(keys[some], n), start[merges], middle[merges], end[merges], dropout)
        out[some] += row_sums(np.where(skipped, marks[merges], U64(0)), np.append(0, np.cumsum(n)))
    return out


def encode_texts(texts: pa.Array, places: np.ndarray, vocabulary: Vocabulary, dropout: float, seed: int, at_once: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts one after the other, and where each text's ids start (one more entry than texts).

    ``places`` holds a number per text that varies its segmentation, ``at_once`` how many possible merges are looked at together. A word is
    a run of spaces with all that follows up to the next; no piece reaches over its end.
    """
    texts = pc.fill_null(texts, "")
    filled = pc.greater(pc.binary_length(texts), 0)
    data, rows_at = column_bytes(pc.if_else(filled, pc.binary_join_element_wise(" ", texts, ""), texts))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    space = data == 32
    begins = np.append(space[:1], space[1:] & ~space[:-1])
    begins[rows_at[:-1][np.diff(rows_at) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    words_at = np.searchsorted(starts, rows_at)
    rows = np.repeat(np.arange(len(texts)), np.diff(words_at))
    keys = span_hashes(data, starts, ends) + U64(seed % 2**63) * U64(0x9E3779B97F4A7C15)
    alike = keys
    if dropout:
        turns = mixed(places.astype(np.uint64)[rows] + mixed((np.arange(len(starts)) - words_at[rows]).astype(np.uint64) + U64(seed % 2**63)))
        words, keys = keys, mixed(keys + turns)
        alike = _alike(words, keys, data, starts, ends - starts, vocabulary, dropout, at_once)
    _, one, which = np.unique(alike, return_index=True, return_inverse=True)
    keys, starts, sizes = keys[one], starts[one], (ends - starts)[one]

    raw, heads, points, lengths = _characters(data, starts, sizes)
    points_at = np.cumsum(lengths) - lengths
    symbols = vocabulary.characters[points]
    symbols = np.where(symbols == UNKNOWN, UNKNOWN + np.arange(len(points), dtype=np.int32), symbols)
    out, counts = np.zeros(len(points), np.int64), np.zeros(len(keys), np.int64)
    for length in np.unique(lengths):
        for group in np.array_split(some := np.flatnonzero(lengths == length), 1 + len(some) * int(length) // 100_000):
            if length > LONG_WORD:
                for k in group:
                    merged = _merge_one(symbols[points_at[k] : points_at[k] + length], keys[k], vocabulary, dropout)
                    out[points_at[k] : points_at[k] + len(merged)], counts[k] = merged, len(merged)
                continue
            merged, left = _merge_many(symbols[points_at[group][:, None] + np.arange(length)], keys[group], vocabulary, dropout)
            kept = np.arange(length) < left[:, None]
            out[(points_at[group][:, None] + np.arange(length))[kept]], counts[group] = merged[kept], left
    out = out[ragged(points_at, counts)]

    bytes_at = np.append(np.flatnonzero(heads), len(raw))
    fallback = out >= UNKNOWN
    width = np.ones(len(out), np.int64)
    width[fallback] = np.diff(bytes_at)[out[fallback] - UNKNOWN]
    at = np.cumsum(width) - width
    ids = np.repeat(out, width)
    ids[ragged(at[fallback], width[fallback])] = raw[ragged(bytes_at[out[fallback] - UNKNOWN], width[fallback])].astype(np.int64) + vocabulary.first_byte
    counts = row_sums(width, np.append(0, np.cumsum(counts)))
    ids_at = np.cumsum(counts) - counts
    return ids[ragged(ids_at[which], counts[which])].astype(np.int32), np.append(0, np.cumsum(counts[which]))[words_at]


def decode_ids(ids: np.ndarray, ids_at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each starts; the space put before each text is gone."""
    sizes = vocabulary.sizes[ids]
    data = vocabulary.bytes[ragged(vocabulary.bytes_at[ids], sizes)]
    at = np.append(0, np.cumsum(sizes))[ids_at]
    keep = np.ones(len(data), bool)
    keep[at[:-1][np.diff(at) > 0]] = False
    return data[keep], np.append(0, np.cumsum(np.maximum(0, np.diff(at) - 1)))


def _encode(pieces: tuple[tuple[str, float], ...], dropout: float, seed: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(pieces)
        for part in text_slices(batches, limit=block_bytes):
            texts = part.column("text")
            ids, at = encode_texts(texts, part.column("place").to_numpy(), vocabulary, dropout, seed, block_bytes // 2)
            back, back_at = decode_ids(ids, at, vocabulary)
            data, rows_at = column_bytes(texts)
            same = np.diff(back_at) == np.diff(rows_at)
            if len(back) == len(data) and same.all():
                same = row_sums(back != data, rows_at) == 0
            else:
                same = np.array([back[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(back_at, back_at[1:], rows_at, rows_at[1:])])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)), pa.array(same)], ["doc_id", "n_pieces", "pieces", "lossless"])

    return run


def encode_documents(documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The piece ids of every whole text.

    ``dropout`` 0 gives the model's own segmentation. ``block_bytes`` of text are
    encoded together: fewer need less memory and more time. Returns one row per input
    row: doc_id, n_pieces, pieces (ids) and lossless (the ids decode to exactly
    the text, checked for each text). Null and empty texts have no pieces. The
    character U+2581, which stands for a space within pieces, is encoded as
    bytes, so that it too comes back. The model file is read by the caller's
    process alone. Further columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select("doc_id", "text", F.xxhash64(F.col("doc_id").cast("string")).alias("place"))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_pieces long, pieces array<int>, lossless boolean"
    return in_tasks(rows, _encode(read_pieces(model_file), dropout, seed, block_bytes), schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces give an empty text."""
    pieces = read_pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(pieces)
        for batch in batches:
            lists = batch.column("pieces")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            data, at = decode_ids(lists.flatten().to_numpy(), np.append(0, np.cumsum(counts)), vocabulary)
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8") for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return in_tasks(encoded.select("doc_id", "pieces"), run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")
