"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded, a gated attention
decides how much it counts, and the weighted mean of the encodings gives the
score. Encoder, attention and output learn together from labels of whole
documents; no passage is ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks, labelled_sample
from martstar.llm.text_blocks import Words, first_of_each, repeated, row_sums, text_slices, texts_in_slices

PASSAGE_WORDS = 50
HIDDEN, GATES = 24, 12
#: Byte classes: small and capital letters, digits, other bytes beyond ASCII, and every other ASCII character by itself.
CLASSES = np.array([0 if 97 <= b < 123 else 1 if 65 <= b < 91 else 2 if 48 <= b < 58 else 3 if b >= 128 else 4 if b < 32 else b - 27 - 10 * (b >= 58) - 26 * (b >= 91) - 26 * (b >= 123) for b in range(256)])
N_CLASSES = int(CLASSES.max()) + 1


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of 50 words, and where each text's passages start. A text without words is one empty passage."""
    words = Words(texts, lower=False)
    counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    at = np.append(0, np.cumsum(counts))
    own = at[words.rows] + (np.arange(len(words.hashes)) - words.at[words.rows]) // PASSAGE_WORDS
    lengths = words.ends - words.starts
    inside = np.append(0, np.cumsum(lengths))
    bytes_at = np.arange(inside[-1]) + np.repeat(words.starts - inside[:-1], lengths)
    table = np.bincount(np.repeat(own, lengths) * N_CLASSES + CLASSES[words.data[bytes_at]], minlength=at[-1] * N_CLASSES).reshape(-1, N_CLASSES)
    hashes, rows, first = words.windows(3)
    again = np.zeros(len(words.hashes), bool)
    again[first[repeated(hashes, rows)]] = True
    spans = np.searchsorted(own, np.arange(at[-1] + 1))
    n = np.maximum(1, np.diff(spans))
    more = [row_sums(x, spans) / n for x in (again, first_of_each(words.hashes, own), lengths / 10)]
    return np.column_stack([np.sqrt(table / np.maximum(1, table.sum(1, keepdims=True))), *more, n / PASSAGE_WORDS]), at


class PassageModel:
    """Weights of the encoder, the gated attention and the output."""

    def __init__(self, x: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(0), x.std(0) + 0.05
        shapes = {"encode": (x.shape[1] + 1, HIDDEN), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "output": (HIDDEN + 1,)}
        self.weights = {k: rng.normal(0, 0.3 / np.sqrt(s[0] / 8), s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((x - self.mean) / self.spread, -6, 6)
        h = np.tanh(x @ w["encode"][:-1] + w["encode"][-1])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = np.exp((content * gate) @ w["attend"])
        share = e / np.repeat(np.add.reduceat(e, at[:-1]), np.diff(at))
        bag = np.add.reduceat(share[:, None] * h, at[:-1])
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "bag": bag, "score": 1 / (1 + np.exp(-(bag @ w["output"][:-1] + w["output"][-1])))}

    def slopes(self, s: dict[str, np.ndarray], at: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its slope per document's output."""
        w, each = self.weights, np.repeat(np.arange(len(error)), np.diff(at))
        bag = error[:, None] * w["output"][:-1]
        pull = s["share"] * ((bag[each] * (s["h"] - s["bag"][each])).sum(1))
        both = pull[:, None] * w["attend"]
        content, gate = both * s["gate"] * (1 - s["content"] ** 2), both * s["content"] * s["gate"] * (1 - s["gate"])
        h = (s["share"][:, None] * bag[each] + content @ w["content"].T + gate @ w["gate"].T) * (1 - s["h"] ** 2)
        return {
            "output": np.append(s["bag"].T @ error, error.sum()), "attend": (s["content"] * s["gate"]).T @ pull, "content": s["h"].T @ content, "gate": s["h"].T @ gate,
            "encode": np.vstack([s["x"].T @ h, h.sum(0)]),
        }


def fit_passages(texts: pa.Array, labels: np.ndarray, steps: int = 150) -> PassageModel | None:
    """Fits whole bags by Adam, both labels weighing the same. None unless both labels occur."""
    if not 0 < labels.sum() < len(labels):
        return None
    parts = [passage_features(part) for part in texts_in_slices(texts)]
    x = np.vstack([features for features, _ in parts])
    at = np.append(0, np.cumsum(np.concatenate([np.diff(starts) for _, starts in parts])))
    model = PassageModel(x)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        state = model.forward(x, at)
        for k, g in model.slopes(state, at, (state["score"] - labels) * weight).items():
            m, v = moments[k]
            m += 0.1 * (g + 1e-5 * model.weights[k] - m)
            v += 0.01 * (g**2 - v)
            model.weights[k] = model.weights[k] - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _score(model: PassageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = np.full(part.num_rows, 0.5) if model is None else model.forward(*passage_features(part.column("text")))["score"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, labelled: DataFrame, labelled_rows: int = 2_500) -> DataFrame:
    """(doc_id, score) for every whole text: how likely its label is 1.

    ``labelled`` has doc_id, text and quality (1 or 0, null: ignored); about
    ``labelled_rows`` of each are learned from. Null and blank texts are scored
    as an empty passage. Without both labels every score is 0.5. One row per
    input row; further columns are ignored; an empty table gives an empty result.
    """
    sample = labelled_sample(labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")), "quality", labelled_rows).orderBy("doc_id").toPandas()
    model = fit_passages(pa.array(sample["text"], pa.string()), (sample["quality"] > 0).to_numpy(dtype=float))
    return in_tasks(documents.select("doc_id", "text"), _score(model), f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
