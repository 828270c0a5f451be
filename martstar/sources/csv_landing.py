"""Landing raw CSV extracts as typed bronze tables.

Each extract is ``<table>.csv`` (or a folder of such files): a header row,
comma separators, double-quote quoting with doubled inner quotes, LF row
ends, NULL as an empty unquoted field and an empty string as ``""``.
Fields bind to the declared schema by position; the header is skipped.

Parsing is strict: fields of every type but text are read as text first and
must have the type's written form, so that nothing is rounded, regrouped or
completed on the way in; any other field fails the run. Because Spark prunes
unread CSV columns, a value check on a column nobody reads would be skipped;
landing therefore writes every declared column, which checks every field.

Quoted fields may hold line breaks, so a line alone does not show whether it
starts a record. Small files are parsed whole, one task each. Larger ones are
split: a first pass counts the quotes of each block of a file, which tells
whether the next block starts inside a quoted field, and then all blocks are
parsed side by side. Only records that cross blocks are put together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.sources.publish import LayerStore, count_rows, new_run_id
from martstar.sources.tables import RAW_SCHEMAS, RAW_TABLES

# NULL is an empty unquoted field. The parser reports such a field as this
# sentinel while a quoted "" stays an empty string.
_NULL_SENTINEL = "\u0000"


def _written_form(kind: T.DataType) -> str:
    """The pattern of a field of this type, without signs of grouping or more digits than the type holds."""
    if isinstance(kind, T.DecimalType):
        return rf"[+-]?[0-9]+(\.[0-9]{{1,{kind.scale}}}0*)?" if kind.scale else "[+-]?[0-9]+"
    if isinstance(kind, T.IntegralType):
        return "[+-]?[0-9]+"
    if isinstance(kind, T.FractionalType):
        return r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    return ".*"


def _strict(field: T.StructField) -> Column:
    """The field as its declared type; an error unless its text has that type's form and range."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    value = F.when(text.rlike(rf"\A(?:{_written_form(field.dataType)})\z"), text.try_cast(field.dataType))
    fault = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text)).cast(field.dataType)
    return F.when(text.isNotNull(), F.coalesce(value, fault)).alias(field.name)


def as_text(schema: T.StructType) -> T.StructType:
    """The same columns, all of them text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of text columns as the declared types; the first field of another form fails the job."""
    return rows.select(*map(_strict, schema))


_FORMAT = {"sep": ",", "quote": '"', "escape": '"', "nullValue": _NULL_SENTINEL, "multiLine": "true", "mode": "FAILFAST"}

# Files of up to this size are parsed by one task each.
WHOLE_FILE_BYTES = 128 << 20


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, each with its file, the start of its block, and whether it has an odd number of quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), (quotes % 2 == 1).alias("odd"), "value")


def _records(inside: dict[tuple[str, int], bool], crossing: bool):
    """Puts the lines of each block together to records.

    ``inside`` tells which blocks start within a quoted field. Gives the records
    that lie within one block or, if ``crossing``, the pieces of all others: the end
    of a record from an earlier block (begins = 0) and the start of one that goes on
    in the next (begins = 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, begins, open_, lines, header = None, 1, False, [], False

        def rows(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, (pa.string(), pa.int64(), pa.int32(), pa.string()))], ["file", "block", "begins", "record"])

        for batch in batches:
            last = batch.num_rows - 1
            if at and not open_ and (batch["file"][last].as_py(), batch["block"][last].as_py()) == at and not batch["odd"].true_count:
                if not crossing:
                    yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array([1] * batch.num_rows, pa.int32()), batch["value"]], ["file", "block", "begins", "record"])
                continue
            found = []
            for file, block, odd, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != at:
                    if lines and crossing:
                        found.append((*at, begins, "\n".join(lines)))
                    at, lines = (file, block), []
                    open_ = inside[at]
                    begins, header = 0 if open_ else 1, block == 0
                lines.append(line)
                open_ ^= odd
                if not open_:
                    if crossing != bool(begins) and not header:
                        found.append((*at, begins, "\n".join(lines)))
                    lines, begins, header = [], 1, False
            yield rows(found)
        if lines and crossing:
            yield rows([(*at, begins, "\n".join(lines))])

    return run


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (column ``record``), headers left out, with every block read by its own task.

    The driver keeps one bit for each block, less than the scan's own list of blocks.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # Without a fixed number, files could be split otherwise once executors come or go.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    lines = _blocks(spark, path)
    odd = lines.groupBy("file", "block").agg((F.count_if("odd") % 2 == 1).alias("odd")).orderBy("file", "block").collect()
    inside = {}
    for _, blocks in groupby(odd, lambda r: r.file):
        blocks = list(blocks)
        inside |= {(r.file, r.block): within for r, within in zip(blocks, accumulate((r.odd for r in blocks), xor, initial=False))}
    schema = "file string, block long, begins int, record string"
    records = lines.mapInArrow(_records(inside, crossing=False), schema)
    if any(inside.values()):
        pieces = lines.mapInArrow(_records(inside, crossing=True), schema)
        whole = pieces.withColumn("n", F.sum("begins").over(Window.partitionBy("file").orderBy("block", "begins")))
        parts = F.array_sort(F.collect_list(F.struct("block", "record")))
        joined = F.array_join(F.transform(parts, lambda p: p["record"]), "\n")
        records = records.unionByName(whole.groupBy("file", "n").agg(F.min("block").alias("block"), F.lit(1).alias("begins"), joined.alias("record")).drop("n"))
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.select(record.alias("record")).where("record <> ''")


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Read one extract under a declared schema, failing on the first bad field.

    Extracts with a file of more than ``whole_file_bytes`` are split into blocks.
    """
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    if largest <= whole_file_bytes:
        return typed(spark.read.schema(as_text(schema)).options(header=True, enforceSchema=True, **_FORMAT).csv(path), schema)
    fields = F.from_csv("record", ", ".join(f"`{f.name}` string" for f in schema), _FORMAT)
    return typed(split_records(spark, path).select(fields.alias("fields")).select("fields.*"), schema)


def extract_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.csv"


def land_bronze(
    spark: SparkSession,
    csv_folder: str,
    bronze_root: str,
    tables: tuple[str, ...] = RAW_TABLES,
    run_id: str | None = None,
) -> tuple[str, DataFrame]:
    """Land every extract into a new bronze run and publish the run.

    Returns ``(run_id, report)`` where the report has one row per extract
    (table_name, row_count) counted on the written tables. If any extract
    fails to parse, the exception propagates before publication, so the
    previously published bronze stays current.
    """
    store = LayerStore(spark, bronze_root)
    run = run_id or new_run_id()
    builders = [(t, (lambda t=t: read_csv_extract(spark, extract_path(csv_folder, t), RAW_SCHEMAS[t]))) for t in tables]
    written = store.write_tables(run, builders)
    store.publish(run, list(tables))
    return run, count_rows(written)
