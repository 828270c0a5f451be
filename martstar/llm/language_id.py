"""Language identification by cross-parsing.

A text is cut into phrases, each the longest string that also occurs in a
language's sample text. The language whose sample explains the text in the
fewest phrases, weighed by the cost of pointing into that sample, wins. A suffix
automaton of each sample finds the phrases; many stretches of text walk it
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks, labelled_sample
from martstar.llm.text_blocks import LOWER, column_bytes, row_sums, text_slices

STRETCH = 512
UNDETERMINED = "und"


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case, all that is no letter as a space."""
    out = LOWER[data]
    after = np.zeros(len(out), bool)
    after[1:] = out[:-1] == 0xC3
    out[after & (out >= 0x80) & (out < 0x9F)] += 0x20
    out[(out < 128) & ((out < 97) | (out > 122))] = 32
    return out


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The moves of every state, state 0 first: its paths spell exactly the substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            to = moves[at][byte]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                twin = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and moves[at].get(byte) == to:
                    moves[at][byte] = twin
                    at = link[at]
        last = new
    return moves


@lru_cache(maxsize=1)
def _automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes of bytes, and for each sample a table of moves by state and code.

    States are stored times the number of codes. Where no phrase goes on, the
    entry is the complement of the state in which the next phrase starts. The
    last code stands for the end of a stretch and stays where it is.
    """
    seen = sorted(set(b"".join(samples)))
    codes = np.zeros(256, np.uint8)
    codes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 2
    tables = []
    for sample in samples:
        moves = suffix_automaton(sample)
        table = np.full((len(moves), width), -1, np.int32)
        for byte, to in moves[0].items():
            table[:, codes[byte]] = ~np.int32(to * width)
        for state, to in enumerate(moves):
            for byte, next_state in to.items():
                table[state, codes[byte]] = next_state * width
        table[:, -1] = np.arange(len(moves)) * width
        tables.append(table.reshape(-1))
    return codes, tables


def phrase_counts(texts: pa.Array, samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The number of phrases of each text (rows) by each sample (columns), and how many of them are bytes that the sample lacks.

    Texts are parsed in stretches of 512 bytes.
    """
    codes, tables = _automata(samples)
    data, at = column_bytes(texts)
    lettered = _letters(data)
    stretches = -(-np.diff(at) // STRETCH)
    rows = np.repeat(np.arange(len(texts)), stretches)
    starts = at[rows] + STRETCH * (np.arange(len(rows)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    sizes = np.minimum(at[rows + 1] - starts, STRETCH)
    coded = np.append(codes[lettered], np.zeros(STRETCH, np.uint8))
    end = codes.max() + 1
    steps = coded[starts + np.arange(STRETCH)[:, None]]
    steps[np.arange(STRETCH)[:, None] >= sizes] = end
    out, unknown = np.zeros((2, len(texts), len(samples)))
    for k, table in enumerate(tables):
        missing = np.ones(256, bool)
        missing[list(set(samples[k]))] = False
        unknown[:, k] = row_sums(missing[lettered], at)
        state, phrases = np.zeros(len(rows), np.int32), np.ones(len(rows), np.int32)
        for step in steps:
            state = table[state + step]
            over = state >> 31
            phrases -= over
            state ^= over
        out[:, k] = np.bincount(rows, phrases, len(texts))
    return out, unknown


def _predict(languages: list[str], samples: tuple[bytes, ...]):
    costs = np.log2([len(s) + 2.0 for s in samples])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            # A byte that a sample lacks costs the same in every language, however short its sample.
            phrases, unknown = phrase_counts(part.column("text"), samples)
            bits = phrases * costs + unknown * (costs.max(initial=0) - costs)
            order = np.sort(np.hstack([bits, np.full((len(bits), 1), np.inf if len(languages) == 1 else bits.max(initial=0))]), 1)
            known = part.column("lettered").to_numpy(zero_copy_only=False) & (len(languages) > 0)
            best = [languages[k] if ok else UNDETERMINED for k, ok in zip(bits.argmin(1) if languages else known, known)]
            with np.errstate(invalid="ignore", divide="ignore"):
                score = np.where(known, 1 - order[:, 0] / (order[:, 0] + order[:, min(1, order.shape[1] - 1)]), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def even_sample(texts: list[str], size: int) -> bytes:
    """About ``size`` bytes of text, as evenly from all texts as their lengths allow."""
    parts, left = [], size
    for k, text in enumerate(sorted((t.encode() for t in texts), key=len)):
        parts.append(text[: left // (len(texts) - k)])
        left -= len(parts[-1])
    return b" ".join(parts)


def identify_languages(documents: DataFrame, labelled: DataFrame, sample_bytes: int = 50_000, labelled_rows: int = 100) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text.

    ``labelled`` has doc_id, text and lang; each language learns from up to
    ``sample_bytes`` of text, taken evenly from about ``labelled_rows`` documents. The score is the
    runner-up's share of the cost of both best languages, from 0.5 (a tie) up.
    Texts that are null or have no letter, and all texts where no language is
    known, are ``und`` with score 0. Ties go to the first language by name. One
    row per input row; further columns are ignored; an empty table gives an empty result.
    """
    sample = labelled_sample(labelled.select("doc_id", "text", "lang").where("text is not null"), "lang", labelled_rows)
    sample = sample.withColumn("text", F.substring("text", 1, sample_bytes)).orderBy("doc_id").toPandas()
    texts = {lang: even_sample(list(group["text"]), sample_bytes) for lang, group in sample.groupby("lang")}
    samples = tuple(_letters(np.frombuffer(t, np.uint8)).tobytes() for t in texts.values())
    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return in_tasks(rows, _predict(list(texts), samples), f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double")
