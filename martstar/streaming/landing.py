"""Continuous landing of extract files as they arrive.

A file-stream source under a declared schema (no inference) feeds a Parquet
file sink. The source logs which files each micro-batch covers and the sink
commits each batch's files in its own log, both under the checkpoint
folder, so a stop and restart resumes after the last committed batch: every
file is landed exactly once, repeats and late rows included, values
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martstar.sources.csv_landing import _NULL_SENTINEL, as_text, typed
from martstar.sources.tables import RAW_SCHEMAS


def read_extract_stream(
    spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over extract files dropped into ``folder``."""
    # Extracts may arrive as files or as folders of part files.
    reader = spark.readStream.schema(as_text(schema) if fmt == "csv" else schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("escape", '"')
            .option("nullValue", _NULL_SENTINEL)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
        )
        return typed(reader.csv(folder), schema)
    return reader.format(fmt).load(folder)


def land_stream(
    spark: SparkSession,
    source_folder: str,
    table: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing ``table`` extracts from ``source_folder`` into ``target``.

    With ``available_now`` the query processes every file present at start
    and stops (the scheduled-batch mode); otherwise it keeps running.
    """
    stream = read_extract_stream(spark, source_folder, RAW_SCHEMAS[table], fmt, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(f"land_{table}_{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The landed rows; only files committed by the sink's log are read."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(target)
