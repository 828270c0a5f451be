"""Dense, repeatable surrogate keys without a global sort or window.

A natural key's surrogate is its position in the order (bucket, key), where
the bucket is the first 16 bits of the key's MD5. Keys are distinct, so
buckets are evenly filled whatever the data's skew, and the order is a pure
function of the key set: two runs give the same assignment however the data
is partitioned, and an independent SQL engine with ``md5`` and
``row_number`` reproduces it exactly.

Plan: a dimension's rows are hash-partitioned by bucket once. Exact repeats are
removed on the way (:func:`distinct_by`, with map-side partial aggregation, so
copies never pile up in one task), and the ``row_number`` within each bucket follows. The per-bucket counts (at most 65,537
rows, fixed by the hash width, not by the data) are turned into start
offsets and broadcast back.

Reports that only join on keys and never show them need no dense numbers:
:func:`with_natural_key` lets the natural key stand in, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions.ids import full_id

BUCKET = "_key_bucket"
# A NULL natural key sorts before every bucket.
NULL_BUCKET = -1


def key_bucket(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    bucket = F.conv(F.substring(F.md5(col.cast("string")), 1, 4), 16, 10).cast("int")
    return F.coalesce(bucket, F.lit(NULL_BUCKET))


def _as_text(df: DataFrame, natural_key: str) -> Column:
    """The key as text, also where ``df`` holds ids in their short form: both get the same numbers."""
    return full_id(natural_key) if isinstance(df.schema[natural_key].dataType, T.BinaryType) else F.col(natural_key)


def bucketed(df: DataFrame, natural_key: str) -> DataFrame:
    """Add the key's bucket and hash-partition the rows by it.

    Meant for rows already reduced to one per natural key: buckets are then
    evenly filled, and the ranking and counting that follow need no further
    shuffle.
    """
    return df.withColumn(BUCKET, key_bucket(_as_text(df, natural_key))).repartition(BUCKET)


def distinct_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows, lying together by ``keys``.

    Copies collapse before the one shuffle, however many there are. The different
    rows of a key are gathered in memory, so they must be few.
    """
    others = [c for c in rows.columns if c not in keys]
    gathered = rows.groupBy(*keys).agg(F.collect_set(F.struct(*others)).alias("_rows"))
    return gathered.select(*keys, F.inline("_rows")).select(*rows.columns)


def with_surrogate_key(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """Add ``key_name`` (1..n) as the first column of a table keyed by ``natural_key``.

    ``df`` must hold one row per natural key; the dimension builders reduce
    their input first.
    """
    base = df if BUCKET in df.columns else bucketed(df, natural_key)
    out_cols = [c for c in df.columns if c != BUCKET]
    within = Window.partitionBy(BUCKET).orderBy(_as_text(df, natural_key).asc_nulls_first())
    ranked = base.withColumn("_rank", F.row_number().over(within))
    sizes = base.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    preceding = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(BUCKET, F.coalesce(F.sum("_size").over(preceding), F.lit(0)).alias("_offset"))
    keyed = ranked.join(F.broadcast(offsets), BUCKET)
    return keyed.select((F.col("_offset") + F.col("_rank")).cast("long").alias(key_name), *out_cols)


def keeping_rows(kept: list[DataFrame]):
    """:func:`with_surrogate_key` for large tables: rows are persisted, as numbering reads them twice.

    They are added to ``kept``, for the caller to free once the table is written.
    """

    def add_key(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
        kept.append(df.persist())
        return with_surrogate_key(kept[-1], natural_key, key_name)

    add_key.by_bucket = True
    return add_key


with_surrogate_key.by_bucket = True


def keeping_keys(existing: DataFrame):
    """An ``add_key`` for new rows of a dimension that is already keyed.

    Rows whose natural key stands in ``existing`` keep their number; the others take
    the next integers, so that the whole dimension stays numbered 1 to n. Rows
    that share a natural key are matched in order.
    """

    def add_key(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
        columns = df.columns
        nth = Window.partitionBy(natural_key)
        known = existing.select(natural_key, key_name).join(df.select(natural_key).distinct(), natural_key, "left_semi")
        known = known.withColumn("_nth", F.row_number().over(nth.orderBy(key_name)))
        rows = df.withColumn("_nth", F.row_number().over(nth.orderBy(*(c for c in columns if c != natural_key))))
        rows = rows.join(known, [natural_key, "_nth"], "left").select(key_name, *columns)
        last = existing.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("_last"))
        added = with_surrogate_key(rows.where(F.col(key_name).isNull()).select(*columns), natural_key, key_name).crossJoin(F.broadcast(last))
        return rows.where(F.col(key_name).isNotNull()).unionByName(added.select((F.col(key_name) + F.col("_last")).alias(key_name), *columns))

    return add_key


def with_natural_key(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """Add ``key_name``, a copy of the natural key, as the first column.

    Spark sees that both columns are one, so rows that lie together by natural
    key need no shuffle to be joined by ``key_name``.
    """
    return df.select(F.col(natural_key).alias(key_name), "*")


def one_row_per_key(df: DataFrame, natural_key: str, add_key) -> DataFrame:
    """``df`` without repeats, ready for ``add_key``.

    Under :func:`with_natural_key` the key alone tells rows apart, which the
    uniqueness rules of silver guarantee; columns that a report doesn't use are then never read.
    For :func:`with_surrogate_key` and :func:`keeping_rows` the rows already lie in their key's bucket.
    """
    if add_key is with_natural_key:
        return df.dropDuplicates([natural_key])
    by_bucket = getattr(add_key, "by_bucket", False)
    return distinct_by(df.withColumn(BUCKET, key_bucket(_as_text(df, natural_key))), BUCKET) if by_bucket else df.distinct()


def surrogate_keys(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """One row per distinct ``natural_key`` of ``df`` with its key in 1..n."""
    keys = bucketed(df.select(natural_key).distinct(), natural_key)
    return with_surrogate_key(keys, natural_key, key_name).select(natural_key, key_name)
