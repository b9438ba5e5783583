"""Current-state tables known by their catalog name and stored in buckets by key."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.versioned import Commit, VersionedTable


class NamedTable(VersionedTable):
    """A catalog table that runs replace as a whole and readers open by name.

    Every run writes a new version folder and then points the catalog entry at
    it, so a reader of the name sees the old state or the complete new one. The
    rows are stored in ``n_buckets`` files by a hash of the key columns, sorted
    by key: merging changes into the table then shuffles the changes alone, and
    writes each bucket from the task that merged it. Spark only relies on the
    buckets if there are at least as many as shuffle partitions, which is the
    default.

    Names are looked up as the catalog does it, by default ignoring case. A
    table that something else made is taken over as it is: its next versions
    are stored as plain files if it has no buckets by these keys. Versions lie
    under ``root``, by default beside the database's tables.
    """

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str], root: str | None = None, n_buckets: int | None = None) -> None:
        self.name = ".".join(f"`{part}`" for part in name.split("."))
        self.keys = list(keys)
        if root is None:
            database = name.rpartition(".")[0] or spark.catalog.currentDatabase()
            root = f"{spark.catalog.getDatabase(database).locationUri}/{name.rpartition('.')[2]}-versions"
        self.n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        super().__init__(spark, root)

    def _described(self) -> dict[str, str]:
        """The catalog's details of the table, by name."""
        return {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}

    def stored_by_key(self) -> bool:
        """Whether the table's entry has buckets by its key columns."""
        columns = self._described().get("Bucket Columns", "")
        return re.findall(r"`(.+?)`", columns) == self.keys

    def latest_commit(self, cached: bool = False) -> Commit | None:
        """The version that the catalog entry points at, or None when there is no such table."""
        if cached and self._known is not None:
            return self._known
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self._described()
        number = re.search(r"/v(\d+)-[0-9a-f]+/?$", details["Location"])
        self._known = Commit(int(number[1]) if number else 0, details["Location"], details["Provider"], None, None)
        return self._known

    def read(self, commit: Commit | None = None) -> DataFrame | None:
        """The table by its name, or the files of a version that is no longer current."""
        current = self.latest_commit()
        if current is None:
            return None
        return self.spark.table(self.name) if commit in (None, current) else super().read(commit)

    def write_version(self, df: DataFrame, n_files: int | None = None, after: Commit | None = None) -> tuple[int, str, str]:
        """Write a state to a fresh folder; the name doesn't lead there until committed."""
        latest = after or self.latest_commit()
        if latest and not self.stored_by_key():
            return super().write_version(df, n_files, latest)
        version, attempt = (latest.version if latest else 0) + 1, uuid.uuid4().hex[:12]
        path = f"{self.root}/versions/v{version:06d}-{attempt}"
        # A merge into a bucketed table leaves every bucket in one task already.
        dealt = df if latest and n_files is None else df.repartition(self.n_buckets, *self.keys)
        dealt.write.format(self.fmt).bucketBy(self.n_buckets, *self.keys).sortBy(*self.keys).option("path", path).saveAsTable(self._draft(attempt))
        if latest:
            # Forgets the draft's entry; the files of a table with a path of its own stay.
            self.spark.sql(f"DROP TABLE {self._draft(attempt)}")
        return version, attempt, path

    def _draft(self, attempt: str) -> str:
        """The name under which a version is written."""
        return f"{self.name[:-1]}__{attempt}`"

    def _commit(self, version: int, attempt: str, data_path: str, fmt: str, run_ts: dt.datetime | None, note: str | None) -> Commit:
        sql = self.spark.sql
        if not self.spark.catalog.tableExists(self.name):
            sql(f"ALTER TABLE {self._draft(attempt)} RENAME TO {self.name}")
        else:
            have = {c.lower() for c in self.spark.table(self.name).columns}
            written = self.spark.read.format(fmt).load(data_path).schema
            new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written if f.name.lower() not in have)
            if new:
                sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new})")
            sql(f"ALTER TABLE {self.name} SET LOCATION '{data_path}'")
        self._known = Commit(version, data_path, fmt, run_ts, note)
        return self._known

    def files_needed(self, current: Commit, target_file_bytes: int) -> int:
        """One file per bucket."""
        return self.n_buckets if self.stored_by_key() else super().files_needed(current, target_file_bytes)
