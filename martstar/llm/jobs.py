"""Runnable jobs over a folder of Parquet tables: documents, labels, pages and benchmark.

Each takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm import edit_fingerprints, importance_sampling, language_id, license_scan, near_duplicates, passage_quality, quality_rules, repeated_passages, secret_scan, source_mixing, subword, web_archive
from martstar.llm.shared import Workspace, part_of

#: Shares of tokens by language that a training mix aims at.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the one with the smallest id is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def passage_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the rest is held out for measuring."""
    documents = _table(spark, folder, "documents")
    held_out = part_of(F.col("doc_id"), 3) == 1
    labelled = documents.where(~held_out).select("doc_id", "text").join(_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scores = passage_quality.score_quality(documents, labelled)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to draw each document for languages to reach their target shares of tokens."""
    return source_mixing.mixing_rates(_table(spark, folder, "documents"), "lang", LANGUAGE_SHARES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is held out for measuring."""
    documents = _table(spark, folder, "documents")
    held_out = part_of(F.col("doc_id"), 5) == 0
    found = language_id.identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reads them back."""
    archives = f"{Workspace(spark, 'web-archive').folder}/archives"
    web_archive.write_archives(_table(spark, folder, "pages"), archives)
    return web_archive.read_archives(spark, archives)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document with merge-dropout, and whether they decode to the same text."""
    return subword.encode_documents(_table(spark, folder, "documents"), piece_model())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, its group of documents alike, and how many it is linked with."""
    work = Workspace(spark, "fingerprints")
    found = work.write(edit_fingerprints.compare_fingerprints(_table(spark, folder, "documents")), "fingerprints")
    return found.join(edit_fingerprints.similar_fingerprints(found), "doc_id", "left")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    documents = _table(spark, folder, "documents")
    return secret_scan.find_secrets(documents, secret_scan.learn_secrets(documents))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the quarter that is drawn."""
    drawn = importance_sampling.importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur anywhere else."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), keep_first=False)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
