"""Readers for raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martstar.sources.tables import RAW_SCHEMAS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; the declared columns come first, in declared order.

    Extra columns a newer extract carries are kept at the end, so profiling
    jobs see them without any change.
    """
    df = spark.read.parquet(table_path(folder, name))
    declared = [f.name for f in RAW_SCHEMAS[name].fields] if name in RAW_SCHEMAS else []
    ordered = [c for c in declared if c in df.columns] + [c for c in df.columns if c not in declared]
    return df.select(*ordered)


def read_raw(spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read the raw extracts of ``folder`` as a dict of lazy DataFrames."""
    return {name: read_table(spark, folder, name) for name in names}
