"""Reading input tables and writing pipeline tables.

Input tables are Parquet files named ``<name>.parquet`` inside a folder.

Pipeline tables (staging, quarantine, mart) are rewritten as a whole on every
change because plain Parquet has no row-level update.  Each table lives in
its own folder and every write goes to a new version subfolder; a version is
visible only once Spark has written its ``_SUCCESS`` marker, so a reader
always sees either the previous complete version or the new one, never a
partial write.  Control tables (audit, quality history) are append-only and
partitioned by day.
"""

from __future__ import annotations

import os
import re
import threading
import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.timeutil import utc_date


# Tables are written again with every change, so smaller files are worth the CPU time.
COMPRESSION = "zstd"
# Data files per partition value from which on a table's rows are gathered again.
SCATTERED_FILES = 8


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the cluster's checkpoint folder
    (``spark.checkpoint.dir``), else the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "claimtide-work")
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:") if root.startswith("file:/") else root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under ``work_root`` for one run of a job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet in a fresh folder of the
    shared work area and return a frame reading it back.

    This cuts the lineage like ``checkpoint()`` but computes the input once
    (an eager checkpoint runs it a second time to write it) and stores it
    columnar.  Survives lost executors: the data is on shared storage.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    _made.paths.append(path)
    return df.sparkSession.read.parquet(path)


def by_day(df: DataFrame, day_col: str) -> DataFrame:
    """``df`` with the rows of each day gathered in few tasks, in the order of days; busy days are split over several."""
    return df.hint("rebalance", day_col).sortWithinPartitions(day_col)


class _Made(threading.local):
    """Folders written by ``materialize`` in this thread, oldest first."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_made = _Made()


def materialize_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """``materialize`` what ``build`` returns, then delete the folders that
    ``build`` materialized on the way, so that a long job holds only results."""
    since = materialized_count()
    result = materialize(build(), label)
    path = _made.paths.pop()
    release_materialized(result.sparkSession, since)
    _made.paths.append(path)
    return result


def release_materialized(spark: SparkSession, since: int = 0) -> None:
    """Delete the folders ``materialize`` wrote in this thread (from position
    ``since`` of its list on).  Only call it once nothing reads them any more."""
    while len(_made.paths) > since:
        path = _made.paths.pop()
        fs, jpath = _hadoop_fs(spark, path)
        fs.delete(jpath, True)


def materialized_count() -> int:
    """Position to pass to ``release_materialized`` later."""
    return len(_made.paths)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Child names of ``path`` on any Hadoop file system ([] when absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, list[int]] = {}
        #: A name under which ``replace`` notes each version before writing it, for runs that must know theirs again after a crash.
        self.writer: str | None = None

    def newer_versions(self, name: str, than: int | None, writer: str) -> tuple[list[int], list[int]]:
        """Complete versions of ``name`` after ``than``: those that ``writer`` wrote and those of others."""
        noted = set(list_dir(self.spark, os.path.join(self.root, "_writers", writer)))
        newer = [v for v in self._versions(name) if v > (than or 0)]
        return [v for v in newer if f"{name}-{v}" in noted], [v for v in newer if f"{name}-{v}" not in noted]

    def _versions(self, name: str) -> list[int]:
        base = os.path.join(self.root, name)
        out = []
        for child in list_dir(self.spark, base):
            m = re.fullmatch(r"v=(\d+)", child)
            if m and exists(self.spark, os.path.join(base, child, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def path(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"v={version}")

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str, schema=None) -> DataFrame:
        """Newest complete version; an empty frame of ``schema`` when absent."""
        return self.read_version(name, self.version(name), schema)

    def read_version(self, name: str, v: int | None, schema=None) -> DataFrame:
        """Version ``v``; an empty frame of ``schema`` for None."""
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name, v))

    def _next_version(self, name: str) -> int:
        """One past every version folder, complete or not, so a write that died
        half-way is never reused or overwritten."""
        seen = [int(m.group(1)) for c in list_dir(self.spark, os.path.join(self.root, name)) if (m := re.fullmatch(r"v=(\d+)", c))]
        return max(seen, default=0) + 1

    def next_path(self, name: str) -> str:
        """Folder for the next version of ``name`` (visible once complete)."""
        return self.path(name, self._next_version(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        settled: DataFrame | None = None,
    ) -> int:
        """Write ``df`` as the next version of ``name`` and return its number.

        With ``partition_by`` the rows are rebalanced by those columns and
        sorted by ``sort_within`` inside each file for min/max skipping.
        ``settled`` are further rows, read from the table's current version and
        unchanged: its files hold them by partition value already, so they are
        written by the tasks that read them, without a shuffle.  As that adds a
        file per value each time, tables with many are rebalanced as a whole.
        """
        if settled is not None and (not partition_by or self._is_scattered(name)):
            df, settled = df.unionByName(settled), None
        v = self._next_version(name)
        self._written.setdefault(name, []).append(v)
        if self.writer:
            fs, note = _hadoop_fs(self.spark, os.path.join(self.root, "_writers", self.writer, f"{name}-{v}"))
            fs.create(note, True).close()
        out = df
        if partition_by:
            # Rebalance by the partition columns: adaptive execution coalesces
            # small partition values into few writers and splits a hot value
            # (say one date holding a third of the rows) over several tasks.
            out = out.hint("rebalance", *partition_by)
            out = out if settled is None else out.unionByName(settled)
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, v))
        return v

    def _is_scattered(self, name: str) -> bool:
        """Whether the current version of ``name`` has many data files for each of its partition values."""
        current = self.version(name)
        if current is None:
            return False
        values = [c for c in list_dir(self.spark, self.path(name, current)) if "=" in c]
        return self._data_files(self.path(name, current)) > SCATTERED_FILES * len(values)

    def replace_days(self, name: str, df: DataFrame, day_col: str, days: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Make ``name``, partitioned by the date column ``day_col``, hold the rows of ``df``, from which it differs on ``days`` only.

        ``days`` has one column of distinct dates, NULL being one of them.  If this store object wrote the current
        version, only those days are rewritten, in place, and days left without rows are deleted.  If the write
        stops half-way, some days are old and some new; doing it again completes it.  A version that another run
        wrote is not touched: the table gets a new version.  ``df`` is read from files that hold its rows by day
        (see ``by_day``), so no rows are moved to write them.
        """
        v = self.version(name)
        if v is None or v not in self._written.get(name, []):
            self.replace(name, df.limit(0), partition_by=[day_col], sort_within=sort_within, settled=df)
            return
        days = days.toDF("_day")
        same = F.col(day_col).eqNullSafe(F.col("_day"))
        rows = df.join(F.broadcast(days), same, "left_semi").sortWithinPartitions(day_col, *sort_within)
        path = self.path(name, v)
        rows.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)
        for (day,) in days.join(df.select(day_col).distinct(), same, "left_anti").collect():
            fs, folder = _hadoop_fs(self.spark, os.path.join(path, f"{day_col}={day or '__HIVE_DEFAULT_PARTITION__'}"))
            fs.delete(folder, True)

    def purge(self, name: str, keep: Sequence[int | None] = ()) -> int:
        """Delete the earlier versions of ``name`` that this store object wrote; returns how many data files went.

        The newest complete version stays, and so do those in ``keep``, which an unfinished run may start from again.
        Versions that other runs wrote are not touched.  A version loses its marker before its files, so one that
        is half deleted is never read.
        """
        current, removed = self.version(name), 0
        for v in [v for v in self._written.get(name, []) if current is not None and v < current and v not in keep]:
            fs, path = _hadoop_fs(self.spark, self.path(name, v))
            removed += self._data_files(self.path(name, v))
            fs.delete(_hadoop_fs(self.spark, os.path.join(self.path(name, v), "_SUCCESS"))[1], False)
            fs.delete(path, True)
            self._written[name].remove(v)
        return removed

    def unused_files(self, name: str) -> int:
        """Data files stored for ``name`` that its current version does not use."""
        versions = [c for c in list_dir(self.spark, os.path.join(self.root, name)) if c != f"v={self.version(name)}"]
        return sum(self._data_files(os.path.join(self.root, name, c)) for c in versions)

    def _data_files(self, path: str) -> int:
        if not exists(self.spark, path):
            return 0
        fs, jpath = _hadoop_fs(self.spark, path)
        return fs.getContentSummary(jpath).getFileCount() - exists(self.spark, os.path.join(path, "_SUCCESS"))

    def append_control(self, name: str, df: DataFrame, time_col: str, required: Sequence[str]) -> None:
        """Append rows to an append-only control table partitioned by the UTC
        day of ``time_col``; a NULL in a ``required`` column fails the write."""
        checked = df.withColumns(
            {
                c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{name}.{c} must not be NULL")).cast(df.schema[c].dataType))
                for c in required
            }
        )
        day = f"{time_col}_day"
        path = os.path.join(self.root, name)
        checked.withColumn(day, utc_date(time_col)).write.mode("append").partitionBy(day).parquet(path)

    def read_control(self, name: str, schema) -> DataFrame:
        path = os.path.join(self.root, name)
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
