"""Current-state tables published as immutable, atomically visible versions.

Plain Parquet cannot be updated in place, and Spark cannot safely overwrite
files it is reading. So every run writes the whole new state to a fresh
folder and then appends a one-row commit record; readers open the newest
committed version. A run stopped at any point leaves at most an uncommitted
folder that no reader ever opens, and the old state stays readable until the
new one is complete. Every attempt writes to its own folder, so a rerun never
has to delete what a stopped run left behind.

Layout under ``root``::

    versions/v000002-<attempt>/part-*.parquet   data of version 2
    commits/v000002-<attempt>/part-*.json       its commit record
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = (
    "version BIGINT, data_path STRING, fmt STRING, run_ts TIMESTAMP_NTZ, "
    "committed_at TIMESTAMP_NTZ, note STRING"
)


@dataclass(frozen=True)
class Commit:
    version: int
    data_path: str
    fmt: str
    run_ts: dt.datetime | None
    note: str | None


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for the duration of one write."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root, unique to this run."""
    return f"{shared_work_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table whose states are published as numbered versions."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # The newest commit this handle has read or made; a run that owns the
        # table reuses it instead of re-reading the commit records.
        self._known: Commit | None = None

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def latest_commit(self, cached: bool = False) -> Commit | None:
        """The newest committed version, or None when the table does not exist.

        With ``cached`` the last commit this handle read or made is returned
        without reading the commit records again.
        """
        if cached and self._known is not None:
            return self._known
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits_path}/*/*.json")
            row = commits.agg(
                F.max_by(F.struct("version", "data_path", "fmt", "run_ts", "note"),
                         F.struct("version", "committed_at", "data_path")).alias("c")
            ).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if row is None or row["c"] is None:
            return None
        c = row["c"]
        self._known = Commit(int(c["version"]), c["data_path"], c["fmt"], c["run_ts"], c["note"])
        return self._known

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def read(self, commit: Commit | None = None) -> DataFrame | None:
        commit = commit or self.latest_commit()
        if commit is None:
            return None
        return self.spark.read.format(commit.fmt).load(commit.data_path)

    def _commit(self, version: int, attempt: str, data_path: str, fmt: str,
                run_ts: dt.datetime | None, note: str | None) -> Commit:
        record = self.spark.createDataFrame(
            [(version, data_path, fmt, run_ts, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
            COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("errorifexists").json(
            f"{self._commits_path}/v{version:06d}-{attempt}")
        self._known = Commit(version, data_path, fmt, run_ts, note)
        return self._known

    def adopt(self, path: str, fmt: str = "parquet", note: str = "adopted", new: bool = False) -> Commit:
        """Make an existing table the current version without copying it.

        ``new`` says the handle's folder was just created for this table, so
        there are no commit records to read.
        """
        latest = None if new else self.latest_commit()
        version = 0 if latest is None else latest.version + 1
        return self._commit(version, uuid.uuid4().hex[:12], path, fmt, None, note)

    def write_version(self, df: DataFrame, n_files: int | None = None,
                      after: Commit | None = None) -> tuple[int, str, str]:
        """Write a state to a fresh folder; nothing is visible until committed.

        ``after`` is the version the state was computed from, when known.
        """
        latest = after if after is not None else self.latest_commit()
        version = 1 if latest is None else latest.version + 1
        attempt = uuid.uuid4().hex[:12]
        data_path = f"{self.root}/versions/v{version:06d}-{attempt}"
        out = df if n_files is None else df.repartition(int(n_files))
        # Let adaptive execution merge the last shuffle's partitions up to its
        # advisory size instead of keeping parallelism, so the version is
        # written in right-sized files rather than many small ones.
        with _session_conf(self.spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"):
            out.write.mode("errorifexists").format(self.fmt).save(data_path)
        return version, attempt, data_path

    def commit_version(self, version: int, attempt: str, data_path: str,
                       run_ts: dt.datetime | None = None, note: str | None = None) -> Commit:
        return self._commit(version, attempt, data_path, self.fmt, run_ts, note)

    def publish(self, df: DataFrame, run_ts: dt.datetime | None = None, n_files: int | None = None,
                note: str | None = None, after: Commit | None = None) -> Commit:
        """Write ``df`` as the next version and make it current in one step."""
        version, attempt, data_path = self.write_version(df, n_files, after)
        return self.commit_version(version, attempt, data_path, run_ts, note)

    def file_count(self, commit: Commit | None = None) -> int:
        df = self.read(commit)
        return 0 if df is None else len(df.inputFiles())

    def data_bytes(self, commit: Commit | None = None) -> int:
        """Total size of a version's data files, from file metadata only (the
        binary-file source reads no contents when only lengths are selected)."""
        commit = commit or self.latest_commit()
        if commit is None:
            return 0
        total = (self.spark.read.format("binaryFile").option("pathGlobFilter", f"*.{commit.fmt}")
                 .option("recursiveFileLookup", "true").load(commit.data_path)
                 .agg(F.sum("length")).first()[0])
        return int(total or 0)

    def files_needed(self, current: Commit, target_file_bytes: int) -> int:
        """Files of the given size that hold a version."""
        return max(1, -(-self.data_bytes(current) // target_file_bytes))


# Size a compacted file should reach.
DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def compact_by_size(table: VersionedTable, target_file_bytes: int = DEFAULT_FILE_BYTES,
                    current: Commit | None = None) -> Commit | None:
    """Compact the current version when its files are less than half full on average.

    It then gets as many files as its size needs at ``target_file_bytes`` each,
    so a small table ends up in one file and compaction never funnels a large
    one into few tasks.
    """
    current = current or table.latest_commit()
    if current is None:
        return None
    files = len(table.read(current).inputFiles())
    needed = table.files_needed(current, target_file_bytes) if files > 1 else 1
    if files < 2 * needed:
        return current
    return compact_table(table, needed, only_if_needed=False, current=current)


def compact_table(table: VersionedTable, n_files: int = 8, only_if_needed: bool = True,
                  current: Commit | None = None) -> Commit | None:
    """Rewrite the current version into at most ``n_files`` files as a new
    version; rows, column order and types are unchanged. The old version
    stays readable until the copy is committed. With ``only_if_needed`` a
    version already in ``n_files`` files or fewer is left as it is."""
    current = current or table.latest_commit()
    if current is None:
        return None
    df = table.read(current)
    if only_if_needed and len(df.inputFiles()) <= n_files:
        return current
    return table.publish(df, run_ts=current.run_ts, n_files=n_files, note="compaction", after=current)
