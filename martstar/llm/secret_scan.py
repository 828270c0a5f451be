"""Secrets in documents: fixed patterns, and a character network for what they miss.

The network is a convolution over a candidate's characters and its surroundings.
It learns from findings of the fixed patterns and from random keys in many written
forms, against words run together and other long strings; half of them with the
surroundings blanked, so that it knows keys by their looks and not only by the word
before them.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks, part_of

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z0-9]+")
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH, DIMENSIONS, FILTERS = 4, 8, 16
LEAST = 16
RECALL = 0.98
# The network's arrays and their shapes.
WEIGHTS = {"letters": (256, DIMENSIONS), "filters": (WIDTH * DIMENSIONS, FILTERS), "bias": (FILTERS,), "output": (FILTERS + 1,)}

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Written forms of keys: what they begin with, their characters, fewest and most of them, and how many stand between dashes (0: no dashes).
KEY_FORMS = (
    ("", UPPER + LOWER + DIGITS + "+/", 20, 88, 0),
    ("", UPPER + LOWER + DIGITS + "-_", 20, 64, 0),
    ("", UPPER + LOWER + DIGITS, 16, 48, 0),
    ("", UPPER + DIGITS, 16, 40, 0),
    ("", LOWER + DIGITS, 16, 40, 0),
    ("", DIGITS + "ABCDEF", 32, 64, 0),
    ("", UPPER + DIGITS, 20, 30, 5),
    ("ghp_", UPPER + LOWER + DIGITS, 36, 36, 0),
    ("sk_live_", UPPER + LOWER + DIGITS, 24, 32, 0),
    ("AIza", UPPER + LOWER + DIGITS + "-_", 35, 35, 0),
)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the fixed patterns, sorted; a match of a key word whose value is under 12 characters is none."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _window(text: str, start: int, end: int) -> str:
    """Fixed-width surroundings and up to 40 characters of a candidate."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def _windows(text: str, start: int, end: int) -> list[str]:
    """Windows over the whole length of a candidate, overlapping by half.

    A candidate over 40 characters also has windows of half the width, of which
    one lies within a key however the words around it fall.
    """
    widths = (INSIDE, INSIDE // 2) if end - start > INSIDE else (INSIDE,)
    return [_window(text, s, min(end, s + width)) for width in widths for s in (*range(start, end - width, width // 2), max(start, end - width))]


def _outside(start: int, end: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of start:end that no known span covers."""
    parts = []
    for s, e, _ in known:
        if s < end and start < e:
            if start < s:
                parts.append((start, s))
            start = e
    return [*parts, (start, end)] if start < end else parts


def _codes(windows: list[str]) -> np.ndarray:
    """Character codes 0 to 127 around a candidate (all that is not ASCII is 127), 128 more inside it."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1)
    codes = np.minimum(points, 127).astype(np.int16)
    codes[:, BEFORE : BEFORE + INSIDE] += 128
    return codes


@dataclass
class SecretModel:
    """Weights of the network, the calibration of its output, the least score of a secret, and the share of secrets among held-out findings of that score."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    precision: float = 1.0

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.lib.stride_tricks.sliding_window_view(self.letters[codes], WIDTH, 1).reshape(len(codes), -1, WIDTH * DIMENSIONS)
        out = x @ self.filters + self.bias
        at = out.argmax(1)
        return x, at, np.maximum(np.take_along_axis(out, at[:, None], 1)[:, 0], 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._pooled(codes[k : k + 2048])[2] for k in range(0, len(codes), 2048)]
        return np.concatenate([*parts, np.zeros((0, FILTERS), np.float32)]) @ self.output[:-1] + self.output[-1]

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probabilities that the candidates are secrets."""
        return 1 / (1 + np.exp(-(self.slope * self.logits(_codes(windows)) + self.shift))) if windows else np.zeros(0)


def _train(model: SecretModel, codes: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 0.01) -> None:
    """Goes over labelled findings ``epochs`` times; half of them have their surroundings blanked each time."""
    blank = _blanked(codes)
    moments = {n: [np.zeros_like(getattr(model, n)) for _ in range(2)] for n in WEIGHTS}
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            step += 1
            batch = np.where(rng.random(len(rows))[:, None] < 0.5, codes[rows], blank[rows])
            x, at, pooled = model._pooled(batch)
            error = (1 / (1 + np.exp(-(pooled @ model.output[:-1] + model.output[-1]))) - labels[rows]) * weight[rows] / len(rows)
            back = error[:, None] * model.output[:-1] * (pooled > 0)
            seen = np.take_along_axis(x, at[:, :, None], 1)
            slopes = {"output": np.append(pooled.T @ error, error.sum()), "bias": back.sum(0), "filters": np.einsum("nf,nfk->kf", back, seen), "letters": np.zeros_like(model.letters)}
            inner = (back[:, :, None] * model.filters.T).reshape(len(rows), FILTERS, WIDTH, DIMENSIONS)
            np.add.at(slopes["letters"], batch[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDTH)], inner)
            for n in WEIGHTS:
                m, v = moments[n]
                m += 0.1 * (slopes[n] - m)
                v += 0.001 * (slopes[n] ** 2 - v)
                setattr(model, n, getattr(model, n) - (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32))


def _blanked(codes: np.ndarray) -> np.ndarray:
    blank = codes.copy()
    blank[:, :BEFORE] = blank[:, BEFORE + INSIDE :] = 0
    return blank


def _calibrate(model: SecretModel, logits: np.ndarray, truth: np.ndarray, times: np.ndarray, recall: float) -> None:
    """Sets calibration, threshold and precision from held-out outputs that occur ``times`` times each."""
    share = times / times.sum()
    spread = np.sqrt(share @ (logits - share @ logits) ** 2) + 1e-6
    a, b = 1.0 / spread, 0.0
    for _ in range(500):
        error = share * (1 / (1 + np.exp(-(a * logits + b))) - truth)
        a, b = a - 0.5 * float(error @ logits) / spread**2, b - 0.5 * float(error.sum())
    model.slope, model.shift = max(a, 1e-3), b
    scores = 1 / (1 + np.exp(-(model.slope * logits + b)))
    secret = np.flatnonzero(truth == 1)
    secret = secret[np.argsort(scores[secret], kind="stable")]
    below = np.cumsum(times[secret])
    model.threshold = float(scores[secret[np.searchsorted(below, int((1 - recall) * below[-1]), "right")]])
    above = scores >= model.threshold
    model.precision = float((times * truth)[above].sum() / times[above].sum())


def _held_out(labels: np.ndarray) -> np.ndarray:
    """Every fifth finding; none where that leaves either side without both kinds."""
    held = np.arange(len(labels)) % 5 == 0
    both = 0 < labels[held].sum() < held.sum() and 0 < labels[~held].sum() < (~held).sum()
    return held if both else np.zeros(len(labels), bool)


def fit_secret_model(windows: list[str], labels: np.ndarray, recall: float = RECALL, epochs: int = 12) -> SecretModel | None:
    """Fits on four fifths of the labelled findings; calibrates and sets the threshold on the rest.

    The threshold is the highest that still finds ``recall`` of the held-out
    secrets, however low; ``precision`` of the model says what that costs. Without both kinds of finding there is no model.
    """
    if not 0 < labels.sum() < len(labels):
        return None
    rng = np.random.default_rng(5)
    model = SecretModel(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.5, 0.2, 0.01, 0.2), WEIGHTS.values())))
    codes, held = _codes(windows), _held_out(labels)
    _train(model, codes[~held], labels[~held], epochs, rng)
    check = held if held.any() else ~held
    _calibrate(model, model.logits(_blanked(codes[check])).astype(float), labels[check], np.ones(check.sum()), recall)
    return model


def random_keys(count: int, seed: int = 11) -> list[str]:
    """Keys of random characters, in all written forms alike."""
    rng = np.random.default_rng(seed)
    keys = []
    for n in range(count):
        start, letters, least, most, group = KEY_FORMS[n % len(KEY_FORMS)]
        key = "".join(letters[k] for k in rng.integers(0, len(letters), rng.integers(least, most + 1)))
        keys.append(start + ("-".join(key[k : k + group] for k in range(0, len(key), group)) if group else key))
    return keys


def _joined_words(text: str) -> tuple[str, int, int] | None:
    """Words from the middle of a text, joined as names and paths are, between their neighbours; None if they are too short."""
    middle = len(text) // 2
    words = [m.group() for m in WORD.finditer(text, middle, middle + 200)][1:-1]
    style = zlib.crc32(text.encode("utf-8", "surrogatepass"))
    name = ("_", "-", "/", "", "=")[style % 5].join([w.capitalize() for w in words] if style // 5 % 3 == 0 else words)[: LEAST + style // 15 % 60]
    before = text[max(0, middle - BEFORE) : middle] + " "
    return (before + name + " " + text[middle : middle + AFTER], len(before), len(before) + len(name)) if len(name) >= LEAST and not known_spans(name) else None


PLAIN = 2


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings (window, secret): 1 for every fixed pattern, 0 for every other long string, PLAIN for joined words of each text."""
    for batch in batches:
        windows, secret = [], []
        for text in batch.column("text").to_pylist():
            known = known_spans(text or "")
            spans = [(m.start(), m.end(), 1) for m in map(lambda s: CANDIDATE.search(text, s[0], s[1]), known) if m]
            spans += [(m.start(), m.end(), 0) for m in CANDIDATE.finditer(text or "") if not any(s < m.end() and m.start() < e for s, e, _ in known)]
            for s, e, kind in spans:
                shown = _windows(text, s, e)
                windows += shown
                secret += [kind] * len(shown)
            if plain := _joined_words(text or ""):
                windows.append(_windows(*plain)[0])
                secret.append(PLAIN)
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(secret, pa.int32())], ["window", "secret"])


def _lessons(findings: pa.Table, first: SecretModel | None, seed: int = 11) -> tuple[list[str], np.ndarray]:
    """Labelled windows in mixed order: findings, and random keys, 2,000 or more, in the surroundings of those that are no fixed pattern.

    Strings that the fixed patterns miss may be secrets all the same. So a
    ``first`` model learns without them, and those that it takes for secrets
    teach the second nothing.
    """
    findings = findings.sort_by([("window", "ascending"), ("secret", "ascending")])
    windows, kinds = findings["window"].to_pylist(), findings["secret"].to_pylist()
    known, plain, other = ([w for w, k in zip(windows, kinds) if k == kind] for kind in (1, PLAIN, 0))
    hosts = plain + other
    around = itertools.cycle(hosts or known)
    keys = [w[:BEFORE] + _windows(key, 0, len(key))[0][BEFORE : BEFORE + INSIDE] + w[BEFORE + INSIDE :] for key, w in zip(random_keys(max(2_000, len(hosts)), seed), around)]
    ordinary = plain + ([w for w, score in zip(other, first.scores(other)) if score < max(0.5, first.threshold)] if first else [])
    every = known + keys + ordinary
    labels = np.repeat(np.float32([1, 0]), [len(known) + len(keys), len(ordinary)])
    order = np.random.default_rng(3).permutation(len(labels))
    return [every[k] for k in order], labels[order]


def _taught_by_all(found: DataFrame, start: SecretModel, first: SecretModel | None, passes: int) -> SecretModel:
    """``start`` after ``passes`` over all findings, whose parts are learned side by side and averaged, and calibrated on what all parts hold out."""

    def learn(model: SecretModel):
        def run(key: tuple, findings: pa.Table) -> pa.Table:
            windows, labels = _lessons(findings, first, 11 + key[0].as_py())
            held, own = _held_out(labels), replace(model)
            if held.any():
                _train(own, _codes(windows)[~held], labels[~held], 1, np.random.default_rng(5), rate=0.002)
            return pa.table({"weights": pa.array([np.concatenate([getattr(own, n).ravel() for n in WEIGHTS])], pa.list_(pa.float32()))})

        return run

    def judge(model: SecretModel):
        def run(key: tuple, findings: pa.Table) -> pa.Table:
            windows, labels = _lessons(findings, first, 11 + key[0].as_py())
            held = _held_out(labels)
            steps = np.floor(100 * model.logits(_blanked(_codes(windows)[held]))) if held.any() else np.zeros(0)
            return pa.table({"step": pa.array(steps, pa.int64()), "truth": pa.array(labels[held], pa.int32(), safe=False)})

        return run

    sizes = [int(np.prod(shape)) for shape in WEIGHTS.values()]
    model = replace(start)
    for _ in range(passes):
        parts = found.groupBy("part").applyInArrow(learn(model), "weights array<float>").select(F.posexplode("weights"))
        # Decimals add up to the same mean in any order.
        means = parts.groupBy("pos").agg(F.avg(F.col("col").cast("decimal(18,12)")).cast("double").alias("mean")).orderBy("pos").toPandas()["mean"]
        arrays = np.split(means.to_numpy(np.float32), np.cumsum(sizes)[:-1])
        model = replace(model, **{n: a.reshape(shape) for (n, shape), a in zip(WEIGHTS.items(), arrays)})
    seen = found.groupBy("part").applyInArrow(judge(model), "step long, truth int").groupBy("step", "truth").count().orderBy("step", "truth").toPandas()
    if seen["truth"].nunique() == 2:
        _calibrate(model, seen["step"].to_numpy(float) / 100, seen["truth"].to_numpy(float), seen["count"].to_numpy(float), RECALL)
    return model


def learn_secrets(documents: DataFrame, part_size: int = 20_000, passes: int = 3) -> SecretModel | None:
    """A model taught by what is found in all documents, and by as many random keys.

    Equal findings count once. They are dealt into parts of about ``part_size``
    findings. The first part gives the network its start; in each of the
    ``passes`` every part goes on from the same weights in a task of its own, and their mean
    is where the next pass begins. Only weights and counts of scores pass through the driver.
    """
    found = in_tasks(documents.select("text"), _findings, "window string, secret int").distinct().persist()
    counts = dict(found.groupBy("secret").count().collect())
    if PLAIN not in counts:
        # Without joined words the other long strings are the ordinary text.
        found, counts = found.withColumn("secret", F.when(F.col("secret") == 0, PLAIN).otherwise(F.col("secret"))), {PLAIN: counts.get(0, 0), 1: counts.get(1, 0)}
    parts = max(1, sum(counts.values()) // part_size)
    dealt = found.withColumn("part", part_of(F.col("window"), parts))
    start = dealt.where("part = 0").select("window", "secret").toArrow()

    def taught(first: SecretModel | None, epochs: int) -> SecretModel | None:
        model = fit_secret_model(*_lessons(start, first), epochs=epochs)
        return model if model is None or parts == 1 else _taught_by_all(dealt, model, first, passes)

    model = taught(None, 4 if counts.get(0) else 12)
    if model is not None and counts.get(0):
        model = taught(model, 12)
    found.unpersist()
    return model


def _scan(model: SecretModel | None, redact: str | None):
    def learned(texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
        """What the model takes for secrets among candidates, and among pieces of 16 characters or more that the known spans leave of them."""
        at = []
        for k, (text, spans) in enumerate(zip(texts, known)):
            for m in CANDIDATE.finditer(text):
                at += [(k, s, e) for s, e in _outside(m.start(), m.end(), spans) if e - s >= LEAST]
        out = [[] for _ in texts]
        for low in range(0, len(at), 16_384):
            some = at[low : low + 16_384]
            shown = [_windows(texts[k], s, e) for k, s, e in some]
            first = np.cumsum([0, *map(len, shown[:-1])])
            for (k, s, e), score in zip(some, np.maximum.reduceat(model.scores([w for windows in shown for w in windows]), first)):
                if score >= model.threshold:
                    out[k].append((s, e, 3))
        return out

    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{s}:{e}" for s, e, kind in spans)

    def without(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for s, e, _ in spans:
            if s >= done:
                parts += [text[done:s], redact]
            done = max(done, e)
        return "".join([*parts, text[done:]]) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [known_spans(t) for t in texts]
            spans = [sorted(a + b, key=lambda s: (s[0], s[2])) if b else a for a, b in zip(known, learned(texts, known))] if model else known
            if redact is not None:
                new = pa.array([without(t, s) if s else old for t, s, old in zip(texts, spans, batch.column("text").to_pylist())], pa.string())
                yield batch.set_column(batch.schema.get_field_index("text"), "text", new)
                continue
            counts = [pa.array([sum(s[2] == kind for s in row) for row in known], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(joined(row).encode()).hexdigest() for row in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array([joined(row) for row in spans], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return run


def find_secrets(documents: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Spans of secrets in every whole text, as kind:start:end in characters, end exclusive.

    Kinds are the fixed patterns assign, access and hex, and learned for what
    the model adds beside them; without a model only the patterns count.
    Returns one row per input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the fixed spans joined by commas) and spans (all of them).
    A null text counts as empty; further columns are ignored; an empty table
    gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return in_tasks(documents, _scan(model, None), schema)


def redact_secrets(documents: DataFrame, model: SecretModel | None = None, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with ``mark`` in place of every secret in text. A null text stays null."""
    return in_tasks(documents, _scan(model, mark), documents.schema)
