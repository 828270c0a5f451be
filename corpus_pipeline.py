"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps, changed where it says so; the last returns their piece ids. Stages
hand over written Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm import near_duplicates, quality_rules, secret_scan, source_mixing, subword
from martstar.llm.jobs import LANGUAGE_SHARES, piece_model
from martstar.llm.shared import Workspace


def _where_kept(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is ``kept``; one without an id is kept."""
    dropped = verdicts.where("not kept and doc_id is not null").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _where_kept(docs, quality_rules.judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _where_kept(docs, near_duplicates.near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars counted anew."""
    return secret_scan.redact_secrets(docs, secret_scan.learn_secrets(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of languages short of their share of tokens repeated."""
    rates = source_mixing.mixing_rates(docs, "lang", LANGUAGE_SHARES, size=None, least=1.0).where("copies > 1 and doc_id is not null")
    repeats = docs.join(rates.select("doc_id", F.col("copies").alias("_copies")).dropDuplicates(["doc_id"]), "doc_id", "left")
    return repeats.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)).cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, encoded in small blocks, as executors still hold memory of the stages before."""
    return subword.encode_documents(docs, piece_model(), block_bytes=1 << 19)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
