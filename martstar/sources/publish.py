"""Atomic publication of a layer's tables.

A layer lives under one root folder::

    <root>/runs/<run_id>/<table>/      Parquet files of one run (with the
                                       job commit's _SUCCESS marker)
    <root>/_published/                 one JSON row per publication

Writers put every table of a run into a fresh run folder, then publish by
appending one row naming the run to ``_published``. That append is a single
Spark job commit, so readers switch from all previous tables to all new ones
at once and never see a partial set. A failed or stopped run never appends,
so the last good run stays current. Rerunning with the same ``run_id``
skips tables whose write committed (their ``_SUCCESS`` marker exists) and
overwrites the rest; without such markers a rerun simply rewrites every
table.

Old runs are freed by :meth:`LayerStore.free_superseded`. A store object removes
only run folders that it began itself; runs of other processes are listed by
:meth:`LayerStore.superseded_runs`, for the platform's own clean-up.

Only Spark and its file systems are used, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class LayerStore:
    """Runs and publications of one layer (bronze, silver or gold)."""

    def __init__(self, spark: SparkSession, root: str, track_progress: bool = True):
        """``track_progress=False`` never looks for committed tables, for
        scratch runs that are never resumed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.track_progress = track_progress
        self._begun: list[str] = []

    # ---- paths ----------------------------------------------------------
    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.run_path(run_id)}/{table}"

    # ---- progress within a run ------------------------------------------
    def is_complete(self, run_id: str, table: str) -> bool:
        """True when the table's write committed (its ``_SUCCESS`` marker exists).

        Resolving the path lists files only; no job runs.
        """
        try:
            self.spark.read.text(f"{self.table_path(run_id, table)}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def completed_tables(self, run_id: str, tables) -> set[str]:
        return {t for t in tables if self.is_complete(run_id, t)}

    def write_table(self, run_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write (overwrite) one table of a run and return it read back."""
        path = self.table_path(run_id, table)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def write_tables(
        self,
        run_id: str,
        builders: list[tuple[str, Callable[[], DataFrame]]],
        on_written: Callable[[str], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Write tables in order, skipping those the run already completed.

        Each builder is called only when its table must be written, so a
        resumed run recomputes nothing it has. ``on_written`` is called after
        each table, which lets a caller stop a run part-way.
        """
        done = self.completed_tables(run_id, [n for n, _ in builders]) if self.track_progress else set()
        out: dict[str, DataFrame] = {}
        for name, build in builders:
            if name in done:
                out[name] = self.spark.read.parquet(self.table_path(run_id, name))
            else:
                out[name] = self.write_table(run_id, name, build())
                if on_written is not None:
                    on_written(name)
        return out

    # ---- removal -----------------------------------------------------------
    def _file_system(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def begin_run(self) -> str:
        """The id of a new run, which this object may remove again."""
        run_id = new_run_id()
        self._begun.append(run_id)
        return run_id

    def discard(self, run_id: str) -> None:
        """Remove all files of an unpublished or superseded run that this object began."""
        if run_id not in self._begun:
            raise ValueError(f"run {run_id} was not begun here")
        if run_id == self.current_run():
            raise ValueError(f"run {run_id} is the current publication")
        files, path = self._file_system(self.run_path(run_id))
        files.delete(path, True)
        self._begun.remove(run_id)

    def stored_runs(self) -> list[str]:
        """Ids of all runs with files in storage, published or not."""
        files, path = self._file_system(f"{self.root}/runs")
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def superseded_runs(self, keep: int = 2) -> list[str]:
        """Stored runs that are not among the latest ``keep`` published ones, and not newer than these either.

        A newer run may still be written by someone, so it is left out.
        """
        published = self.published_runs()
        if not published:
            return []
        kept = published[-max(1, keep) :]
        return [r for r in self.stored_runs() if r not in kept and (r in published or r < published[-1])]

    def free_superseded(self, keep: int = 2) -> list[str]:
        """Remove superseded and stopped runs that this object began; returns their ids.

        The current publication always stays. With ``keep`` of 2 or more,
        readers that opened the publication before it can finish as well.
        """
        published = self.published_runs()
        if not published or published[-1] not in self._begun:
            return []
        removed = [r for r in self._begun[: self._begun.index(published[-1])] if r not in published[-max(1, keep) :]]
        for run_id in removed:
            self.discard(run_id)
        return removed

    # ---- publication -----------------------------------------------------
    def _published(self) -> list:
        try:
            return self.spark.read.schema(PUBLISHED_SCHEMA).json(f"{self.root}/_published").collect()
        except AnalysisException:
            return []

    def published_runs(self) -> list[str]:
        """Ids of all published runs, the current one last; a run published again counts at its last place."""
        latest = {r["run_id"]: (r["sequence"], r["published_at"]) for r in sorted(self._published(), key=lambda r: (r["sequence"], r["published_at"]))}
        return sorted(latest, key=latest.get)

    def published_tables(self) -> dict[str, list[str]]:
        """The tables of every published run."""
        return {r["run_id"]: r["tables"] for r in sorted(self._published(), key=lambda r: (r["sequence"], r["published_at"]))}

    def current_run(self) -> str | None:
        return next(reversed(self.published_runs()), None)

    def latest_run_before(self, run_id: str) -> str | None:
        """The most recently published run whose id sorts before ``run_id``.

        Lets a replayed step start again from the state the step before it
        published, whether or not its own earlier attempt got as far as
        publishing.
        """
        rows = [r for r in self._published() if r["run_id"] < run_id]
        if not rows:
            return None
        return max(rows, key=lambda r: (r["sequence"], r["published_at"]))["run_id"]

    def read_run(self, run_id: str, tables: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
        return {t: self.spark.read.parquet(self.table_path(run_id, t)) for t in tables}

    def publish(self, run_id: str, tables: list[str]) -> None:
        """Make ``run_id`` current: one appended row, committed atomically."""
        rows = self._published()
        seq = 1 + max((r["sequence"] for r in rows), default=0)
        stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
        self.spark.createDataFrame([(seq, run_id, stamp, list(tables))], PUBLISHED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(f"{self.root}/_published")

    def read_current(self, tables: list[str] | tuple[str, ...]) -> dict[str, DataFrame] | None:
        """The tables of the current publication, or None when nothing is published."""
        run_id = self.current_run()
        if run_id is None:
            return None
        return {t: self.spark.read.parquet(self.table_path(run_id, t)) for t in tables}


def count_rows(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """(table_name, row_count) for written tables; counts read no columns."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias(name_col), "row_count")
        for t, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
