"""Helpers shared by the corpus operators: written intermediate tables, hold-out parts and bounded labelled samples."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import martstar
from martstar.session import new_run_folder

_sent: set[str] = set()


def in_tasks(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(run, schema)``, with this package at hand in every executor.

    The package's source goes out once per application as a Python file of the
    session, so that clusters need not have it installed.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent:
        archive = os.path.join(tempfile.mkdtemp(prefix="martstar-package-"), "martstar.zip")
        root = Path(martstar.__file__).parent
        with zipfile.ZipFile(archive, "w") as package:
            for source in sorted(root.rglob("*.py")):
                package.write(source, source.relative_to(root.parent))
        context.addPyFile(archive)
        _sent.add(context.applicationId)
    return df.mapInArrow(run, schema)


class Workspace:
    """Tables of one run, written to the cluster's shared folder and read back.

    A written table cuts the lineage: a lost executor costs a read of its
    files, not a repeat of the steps before.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_folder(spark, purpose)
        self.count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def part_of(key: Column, parts: int) -> Column:
    """A fixed part 0..parts-1 of each key, from the CRC-32 of its text; 0 for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are picked by a hash of their key, so that a repeated run picks the
    same ones. The labels themselves are few: their counts pass through the
    driver.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    wanted = F.lit(False)
    for value, count in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (place < min(1.0, per_label / count)))
    return rows.where(wanted)
