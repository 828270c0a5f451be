"""Quality rules over document statistics: fixed rules first, boosted trees for the rest.

The statistics of every whole text are computed once and written; the trees
are fitted on a bounded sample of labelled documents and then score the written
statistics, so texts are read a single time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.boosted_trees import TreeEnsemble, fit_trees
from martstar.llm.shared import Workspace, in_tasks, labelled_sample
from martstar.llm.text_blocks import Words, first_of_each, repeated, row_sums, span_hashes, text_slices

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OTHER_COUNTS = ("n_chars", "n_lines", "n_letters", "n_upper", "n_digits", "n_marks", "n_bare_marks", "n_distinct_words")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
#: The shares the trees see, and in which direction each may move the score.
FEATURES = {
    "n_symbols/n_chars": -1, "n_dup_lines/n_lines": -1, "n_repeat_words/n_words": -1, "n_upper/n_letters": -1, "n_digits/n_chars": 0,
    "n_marks/n_chars": -1, "n_bare_marks/n_words": -1, "n_distinct_words/n_words": 0, "word_chars/n_words": 0, "n_words/n_lines": 0,
}
LABELLED_ROWS = 20_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = Words(part.column("text"), lower=False)
        data, at = words.data, words.rows_at
        characters = (data & 0xC0) != 0x80
        inside = np.zeros(len(data) + 1, np.int32)
        np.add.at(inside, words.starts, 1)
        np.add.at(inside, words.ends, -1)
        inside = np.cumsum(inside[:-1]) > 0

        breaks = np.flatnonzero(data == 10)
        starts, ends = np.sort(np.concatenate([at[:-1], breaks + 1])), np.sort(np.concatenate([breaks, at[1:]]))
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        line_rows = np.searchsorted(at, starts, "right") - 1
        copies = ~first_of_each(span_hashes(data, starts, ends), line_rows)

        hashes, rows, first = words.windows(3)
        first = first[repeated(hashes, rows)]
        covered = np.zeros(len(words.hashes), bool)
        for k in range(3):
            covered[first + k] = True
        lengths = words.ends - words.starts
        tally = lambda rows: np.bincount(rows, minlength=part.num_rows)
        counts = {
            "n_words": words.counts, "word_chars": row_sums(characters & inside, at), "n_symbols": row_sums(SYMBOLS[data], at),
            "n_dup_lines": tally(line_rows[copies]), "n_repeat_words": row_sums(covered, words.at), "n_chars": row_sums(characters, at),
            "n_lines": tally(line_rows), "n_letters": row_sums(LETTERS[data], at), "n_upper": row_sums((data >= 65) & (data < 91), at),
            "n_digits": row_sums((data >= 48) & (data < 58), at), "n_marks": row_sums(MARKS[data], at),
            "n_bare_marks": row_sums((lengths == 1) & MARKS[data[words.starts]], words.at), "n_distinct_words": tally(words.rows[first_of_each(words.hashes, words.rows)]),
        }
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in (*BASE_COUNTS, *OTHER_COUNTS))], ["doc_id", *BASE_COUNTS, *OTHER_COUNTS])


def document_statistics(documents: DataFrame) -> DataFrame:
    """One row of counts per document; a null text counts as empty."""
    documents = documents.select("doc_id", "text")
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in (*BASE_COUNTS, *OTHER_COUNTS))
    return in_tasks(documents, _counts, schema)


def _shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    parts = [f.split("/") for f in FEATURES]
    return np.stack([counts[a] / np.maximum(1, counts[b]) for a, b in parts], 1)


def _score(model: TreeEnsemble):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = _shares({c: part.column(c).to_numpy() for c in (*BASE_COUNTS, *OTHER_COUNTS)})
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", *BASE_COUNTS)), pa.array(model.scores(x))], ["doc_id", *BASE_COUNTS, "score"])

    return run


def judge_quality(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, threshold: float = 0.5) -> DataFrame:
    """The counts and the verdict on every document.

    ``labels`` has doc_id and quality (1 good, 0 bad); at most about
    ``labelled_rows`` documents of each label are used for fitting. Returns one
    row per input row: doc_id, the counts of BASE_COUNTS, base_failed (fewer
    than 50 words, or over half of the words in three-word runs that the text
    repeats), score (0 to 1) and kept (neither failed nor scored under
    ``threshold``).

    A null text counts as empty and fails. Rows with null labels or without a
    document are not learned from; with no label, or only one kind, the fixed
    rules decide (all labelled bad: nothing is kept). Further columns are
    ignored, repeated rows give repeated results, an empty table an empty one.
    """
    counts = Workspace(documents.sparkSession, "quality-rules").write(document_statistics(documents), "statistics")
    labelled = labels.where("quality is not null").select("doc_id", "quality").join(counts, "doc_id")
    sample = labelled_sample(labelled, "quality", labelled_rows).orderBy("doc_id").toPandas()
    x = _shares({c: sample[c].to_numpy() for c in (*BASE_COUNTS, *OTHER_COUNTS)})
    model = fit_trees(x, (sample["quality"] > 0).to_numpy(dtype=float), np.array(list(FEATURES.values())))
    scored = in_tasks(counts, _score(model), f"doc_id {dict(counts.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in BASE_COUNTS) + ", score double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return scored.select("doc_id", *BASE_COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
