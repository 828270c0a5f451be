"""Licence notices in documents, by phrases and by an exact set-similarity join with templates.

A template matches where a block of neighbouring words holds enough of its words
in any order, wherever the block starts. Words are ordered by how rare they are
in the whole corpus; a match must hold one of a template's rarest words, so only
words around those are ever compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks
from martstar.llm.text_blocks import ALNUM_BYTES, Words, text_slices

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Standard notices by label. Licences of one family differ in a few words only: phrases in brackets must stand in a match as they are.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "released under the [mit license]": "mit",
    "licensed under the [apache license version 2] 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the [mozilla public license] v 2 0": "mpl-2",
}
GNU_LICENSES = {
    "[gnu general public license] [version 2]": "gpl-2",
    "[gnu general public license] [version 3]": "gpl-3",
    "[gnu lesser general public license] [version 2 1]": "lgpl-2.1",
    "[gnu lesser general public license] [version 3]": "lgpl-3",
    "[gnu affero general public license] [version 3]": "agpl-3",
}
for _names, _label in GNU_LICENSES.items():
    _name, _version = _names.split("] ")
    TEMPLATES[f"is free software you can redistribute it and or modify it under the terms of the {_name}] as published by the free software foundation either {_version}"] = _label
    TEMPLATES[f"is licensed under the {_name}] {_version}"] = _label
for _terms in ("", "sharealike", "noncommercial", "noderivatives", "noncommercial sharealike", "noncommercial noderivatives"):
    _label = "-".join(["cc-by", *({"sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd"}[t] for t in _terms.split())])
    for _version in ("4 0] international", "3 0] unported"):
        TEMPLATES[f"licensed under a creative commons [{' '.join(['attribution', *_terms.split(), _version])} license"] = _label
#: A block has twice the words of its template, and at least this many.
BLOCK_WORDS = 32


def word_hashes(phrase: str) -> np.ndarray:
    return Words(pa.array([phrase]), ALNUM_BYTES).hashes


@dataclass
class Template:
    """A template's distinct words, rarest first, how many of them a match needs, in how many words of a text, and which phrases among them."""

    label: str
    words: np.ndarray
    needed: int
    block: int
    phrases: list[np.ndarray]

    @property
    def prefix(self) -> np.ndarray:
        """The rarest words: a block without any of them cannot hold enough of the others."""
        return self.words[: len(self.words) - self.needed + 1]


def _word_counts(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in text_slices(batches):
            hashes = Words(part.column("text"), ALNUM_BYTES).hashes
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int64)), pa.array(total)], ["word", "n"])

    return run


def ordered_templates(documents: DataFrame, templates: dict[str, str], threshold: float) -> list[Template]:
    """Templates with their words ordered by frequency over all documents."""
    spelled = [word_hashes(t) for t in templates]
    phrases = [[word_hashes(p) for p in re.findall(r"\[(.*?)\]", t)] for t in templates]
    sets = [np.unique(hashes) for hashes in spelled]
    vocabulary = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    counted = in_tasks(documents.select("text"), _word_counts(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n")).collect() if len(vocabulary) else []
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in counted:
        counts[word] = n
    rank = {h: (n, h) for h, n in zip(vocabulary.tolist(), counts.tolist())}
    return [Template(label, np.array(sorted(s.tolist(), key=rank.get), np.uint64), int(np.ceil(threshold * len(s) - 1e-9)), max(BLOCK_WORDS, 2 * len(hashes)), held) for s, hashes, held, label in zip(sets, spelled, phrases, templates.values())]


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand in a row within one text: the first word of each place."""
    at = np.flatnonzero(words.hashes == phrase[0])
    at = at[at + len(phrase) <= len(words.hashes)]
    for k, h in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + k] == h]
    return at[at + len(phrase) <= words.at[np.searchsorted(words.at, at, "right")]]


def matches(words: Words, templates: list[Template]) -> dict[int, dict[str, float]]:
    """Per row the labels whose template a block holds, with the largest share of template words found.

    Every block is looked at: a word counts for all blocks that start after the
    same word's last place before it and reach as far as the word itself. Texts
    of fewer words than a match needs are passed over.
    """
    found: dict[int, dict[str, float]] = {}
    for template in templates:
        at = np.flatnonzero(np.isin(words.hashes, template.words))
        at = at[words.counts[np.searchsorted(words.at, at, "right") - 1] >= template.needed]
        rare = at[np.isin(words.hashes[at], template.prefix)]
        if not len(rare):
            continue
        after = np.searchsorted(rare, at)
        near = np.minimum(np.abs(at - rare[np.maximum(0, after - 1)]), np.abs(at - rare[np.minimum(after, len(rare) - 1)]))
        at = at[near < template.block]
        rows = np.searchsorted(words.at, at, "right") - 1
        order = np.argsort(words.hashes[at], kind="stable")
        again = words.hashes[at[order[1:]]] == words.hashes[at[order[:-1]]]
        first = np.searchsorted(at, np.maximum(words.at[rows], at - template.block + 1))
        first[order[1:][again]] = np.maximum(first[order[1:][again]], order[:-1][again] + 1)
        held = np.cumsum(np.bincount(first, minlength=len(at)) - np.append(0, np.ones(len(at) - 1, np.int64)))
        enough = held >= template.needed
        for phrase in template.phrases:
            places = np.append(phrase_places(words, phrase), len(words.hashes)) if enough.any() else np.array([len(words.hashes)])
            following = places[np.minimum(np.searchsorted(places, at), len(places) - 1)]
            enough &= following + len(phrase) <= np.minimum(at + template.block, words.at[rows + 1])
        for row, n in zip(rows[enough].tolist(), held[enough].tolist()):
            labels = found.setdefault(row, {})
            labels[template.label] = max(labels.get(template.label, 0.0), n / len(template.words))
    return found


def _scan(templates: list[Template], phrases: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = [(word_hashes(p), label) for p, label in phrases.items()]
        for part in text_slices(batches):
            words = Words(part.column("text"), ALNUM_BYTES)
            n, places, base = part.num_rows, [], {}
            for hashes, label in spelled:
                at = phrase_places(words, hashes)
                rows = np.searchsorted(words.at, at, "right") - 1
                places.append(np.stack([rows, at - words.at[rows]], 1))
                for row in set(rows.tolist()):
                    base.setdefault(row, set()).add(label)
            places = np.concatenate([*places, np.zeros((0, 2), np.int64)])
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            np.minimum.at(first, places[:, 0], places[:, 1])
            np.maximum.at(last, places[:, 0], places[:, 1])
            like = matches(words, templates)
            labels = [",".join(sorted(base.get(k, set()) | set(like.get(k, ())))) for k in range(n)]
            scores = [1.0 if k in base else max(like.get(k, {}).values(), default=0.0) for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(np.bincount(places[:, 0], minlength=n).astype(np.int64)), pa.array(first, mask=last < 0),
                    pa.array(last, mask=last < 0), pa.array([",".join(sorted(base.get(k, ()))) for k in range(n)], pa.string()), pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return run


def scan_licenses(documents: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.85) -> DataFrame:
    """The licences each whole text names.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    A-Z in lower case. Returns one row per input row: doc_id, n_words, n_base
    (places where a phrase's words stand in a row), first_word and last_word (the
    first and last of these places, null without any), base_labels (of phrases),
    labels (of phrases and of templates of whose words a block holds at least
    ``threshold``, and its bracketed phrases word for word), both sorted, distinct and joined by commas, and score (1 for
    a phrase, else the best share of a matching template). Null texts count as empty; further columns are ignored;
    an empty table gives an empty result.
    """
    ordered = ordered_templates(documents, templates, threshold)
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return in_tasks(documents.select("doc_id", "text"), _scan(ordered, phrases), schema)
