"""Versioned output tables with atomic commits, safe against interrupted and retried jobs.

A table is a directory of numbered subdirectories, one per commit::

    clean_sales/00000001-full/
    clean_sales/00000002-change-march/

A commit becomes visible once its subdirectory has a ``_SUCCESS`` marker, so it is atomic for readers, even on
object stores. Nothing is overwritten or deleted: active readers keep their files, and
:meth:`VersionedDirectory.obsolete_folders` lists what a retention policy may delete. A table supports only one
writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import (
    null_safe_join,
    hint_merge_join,
    split_by_bloom_filter,
)
from tallyloom.sources.files import is_file, glob_paths, get_total_bytes, write_text

SUCCESS_MARKER = "_SUCCESS"

# Compaction rewrites the table once the deltas reach this fraction of the base size. Below it, only deltas are merged.
COMPACTION_THRESHOLD = 0.25
# A point lookup in a sorted table reads about one Parquet page of this many rows from each file.
PARQUET_PAGE_ROW_LIMIT = 500

# A commit of one of these kinds supersedes all deltas since the last full snapshot.
_COMPACTED_KINDS = ("appends", "changes")
_COMMIT_DIR_PATTERN = re.compile(
    r"(\d{8})-(full|appends?|changes?)(?:-([\w.-]+))?", re.ASCII
)


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str | None
    path: str


class VersionedDirectory:
    """A directory whose contents, in any format, are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return any(self._writes())

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to populate a new subdirectory, commit it as the current version and return its path."""
        return self._commit("full", None, lambda commit: write_fn(commit.path))

    def current(self) -> str:
        """Return the path of the latest completed commit."""
        return self._live()[-1].path

    def version(self) -> int:
        """Return the monotonically increasing number of the latest completed commit, or 0 if there is none."""
        return next((commit.number for commit in self._writes()), 0)

    def obsolete_folders(self) -> list[str]:
        """List the subdirectories that new readers do not use: superseded commits and aborted writes."""
        live_versions = {commit.number for commit in self._live()}
        latest_version = max(live_versions)
        unused_commits = [
            commit
            for commit in self._writes(complete=False)
            if commit.number not in live_versions
        ]
        return sorted(
            commit.path for commit in unused_commits if commit.number < latest_version
        )

    def _writes(
        self, batch: str | None = None, complete: bool = True
    ) -> Iterator[_Commit]:
        """Yield commits newest first, optionally for one batch. ``complete=False`` adds aborted and running writes."""
        suffix = f"/{SUCCESS_MARKER}" if complete else ""
        for matched_path in glob_paths(
            self.spark, f"{self.path}/*{batch or ''}{suffix}"
        ):
            path = matched_path.removesuffix(suffix)
            name_match = _COMMIT_DIR_PATTERN.fullmatch(path.rpartition("/")[2])
            if name_match and batch in (None, name_match[3]):
                yield _Commit(int(name_match[1]), name_match[2], name_match[3], path)

    def _live(self) -> list[_Commit]:
        """Return the last full snapshot and all later commits not superseded by compaction, oldest first."""
        live_commits = []
        for commit in self._writes():
            if (
                commit.kind == "full"
                or not live_commits
                or live_commits[-1].kind not in _COMPACTED_KINDS
            ):
                live_commits.append(commit)
            if commit.kind == "full":
                break
        if not live_commits:
            raise FileNotFoundError(f"nothing complete is stored in {self.path}")
        return live_commits[::-1]

    def _commit(
        self, kind: str, batch: str | None, write_fn: Callable[[_Commit], None]
    ) -> str:
        latest_commit = next(self._writes(complete=False), None)
        version = latest_commit.number + 1 if latest_commit else 1
        dir_name = f"{version:08d}-{kind}" + ("" if batch is None else f"-{batch}")
        if not _COMMIT_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '.', '_' and '-': {batch!r}"
            )
        path = f"{self.path}/{dir_name}"
        write_fn(_Commit(version, kind, batch, path))
        if not is_file(self.spark, f"{path}/{SUCCESS_MARKER}"):
            write_text(self.spark, f"{path}/{SUCCESS_MARKER}", "")
        return path


class StoredTable(VersionedDirectory):
    """A Parquet table whose contents are replaced atomically.

    With ``sorted_by``, each file is sorted by that column, so a filter on it skips nearly all Parquet pages. This
    needs no shuffle, and keeps a skewed value spread across files. Rows where ``gaps_in`` is null come first in each
    sorted file, in the same sort order, so a scan for only those rows skips the rest. A point lookup then reads up
    to three pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        gaps_in: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.sorted_by = sorted_by
        self.gaps_in = gaps_in
        self._schema: StructType | None = None

    def first_batch(self) -> str | None:
        """Return the batch name of the oldest live commit."""
        return self._live()[0].batch

    def has_batch(self, batch: str) -> bool:
        return any(self._writes(batch))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_commits = self._live()
        if live_commits[-1].kind.startswith("change"):
            raise ValueError(
                f"{self.path} holds changes by key, and must be read as a KeyedTable"
            )
        return self._scan([commit.path for commit in live_commits])

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored rows."""
        return self._scan([self._store("full", batch, df)])

    def _store(self, kind: str, batch: str | None, df: DataFrame) -> str:
        path = self._commit(
            kind, batch, lambda commit: self._write_files(df, commit.path)
        )
        self._schema = df.schema
        return path

    def _write_files(self, df: DataFrame, path: str) -> None:
        if self.sorted_by is None:
            df.write.parquet(path)
        else:
            # Nulls sort first. Unlike a boolean flag, this leading sort key rarely needs a tie-break.
            nulls_first_keys = (
                [F.when(F.col(self.gaps_in).isNotNull(), F.col(self.sorted_by))]
                if self.gaps_in
                else []
            )
            writer = df.sortWithinPartitions(*nulls_first_keys, self.sorted_by).write
            writer.option(
                "parquet.page.row.count.limit", PARQUET_PAGE_ROW_LIMIT
            ).parquet(path)

    def _compact(
        self,
        max_deltas: int,
        compacted_kind: str,
        scan_fn: Callable[[Sequence[str]], DataFrame],
    ) -> None:
        """Compact once there are ``max_deltas`` delta commits, at a cost proportional to the data added."""
        base, *deltas = self._live()
        if len(deltas) < max_deltas:
            return
        paths = [commit.path for commit in deltas]
        if base.kind != "full":
            self.replace(self.read())
        elif sum(
            get_total_bytes(self.spark, path) for path in paths
        ) >= COMPACTION_THRESHOLD * get_total_bytes(self.spark, base.path):
            self.replace(self.read(), base.batch)
        else:
            self._commit(
                compacted_kind,
                None,
                lambda commit: self._write_files(
                    scan_fn(paths).hint("rebalance"), commit.path
                ),
            )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*paths)
        self._schema = df.schema
        return df


class AppendOnlyTable(StoredTable):
    """An append-only table whose writes are idempotent by batch name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        max_batches: int = 64,
        gaps_in: str | None = None,
    ) -> None:
        super().__init__(spark, path, sorted_by, gaps_in)
        self.max_batches = max_batches

    def append(self, df: DataFrame, batch: str) -> DataFrame:
        """Append ``df`` unless ``batch`` is already committed, and return the stored rows of that batch.

        Compaction runs first, so the directory of the latest batch, which a stream may replay, is never obsolete.
        """
        if existing_paths := [commit.path for commit in self._writes(batch)]:
            return self._scan(existing_paths)
        if self.exists():
            self._compact(self.max_batches, "appends", self._scan)
        return self._scan([self._store("append", batch, df)])


def _union_row_versions(
    base_df: DataFrame, base: _Commit, changes_df: DataFrame
) -> DataFrame:
    """Union the base snapshot with the upserted rows in ``changes_df``, with each row's commit number in ``_write``."""
    return base_df.withColumn("_write", F.lit(base.number)).unionByName(
        changes_df.filter(~F.col("_removed")).drop("_removed")
    )


class UpsertTable(StoredTable):
    """A merge-on-read table in which an upsert replaces all rows for a key and writes only the new rows.

    Changes are stored as deltas next to the last full snapshot and applied at read time with an anti join, which
    most unchanged rows bypass. Once there are ``max_changes`` deltas, they are compacted into one, or into a new
    full snapshot if they have grown large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
        max_changes: int = 32,
        gaps_in: str | None = None,
    ) -> None:
        super().__init__(spark, path, sorted_by, gaps_in)
        self.keys = list(keys)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        base, *deltas = self._live()
        base_df = self._scan([base.path])
        if not deltas:
            return base_df
        changes_df = self._scan_changes([commit.path for commit in deltas])
        maybe_changed_df, unchanged_df = split_by_bloom_filter(
            base_df, changes_df, self.keys
        )
        return unchanged_df.unionByName(
            self._newest(
                _union_row_versions(maybe_changed_df, base, changes_df), changes_df
            )
        )

    def look_up(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``filter_fn(self.read())`` with one scan of the base snapshot instead of two, for selective filters.

        ``filter_fn`` must keep or drop each row independently. It is pushed down below the anti join, which
        shuffles the rows that pass the filter.
        """
        base, *deltas = self._live()
        base_df = self._scan([base.path])
        if not deltas:
            return filter_fn(base_df)
        changes_df = self._scan_changes([commit.path for commit in deltas])
        return self._newest(
            filter_fn(_union_row_versions(base_df, base, changes_df)), changes_df
        )

    def _newest(self, versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the rows of ``versions_df`` that no later commit in ``changes_df`` has replaced or deleted."""
        latest_df = changes_df.groupBy(*self.keys).agg(F.max("_write").alias("_newest"))
        is_superseded = F.col("_write") < F.col("_newest")
        return null_safe_join(
            versions_df, hint_merge_join(latest_df), self.keys, "anti", is_superseded
        ).drop("_write")

    def _scan_changes(self, paths: Sequence[str]) -> DataFrame:
        base_schema = self._schema or self._scan([self._live()[0].path]).schema
        change_schema = (
            StructType(list(base_schema))
            .add("_write", "integer")
            .add("_removed", "boolean")
        )
        return self.spark.read.schema(change_schema).parquet(*paths)

    def upsert(
        self, df: DataFrame, clearing: DataFrame | None = None, batch: str | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same keys. Key comparison is null-safe.

        Stored rows for the keys in ``clearing`` are deleted even if ``df`` has no rows for those keys.
        """
        if not self.exists():
            self.replace(df, batch)
            return
        changes_df = df.withColumn("_removed", F.lit(False))
        if clearing is not None:
            tombstones_df = clearing.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        def write_changes(commit: _Commit) -> None:
            self._write_files(
                changes_df.withColumn("_write", F.lit(commit.number)), commit.path
            )

        self._commit("change", batch, write_changes)
        self._compact(self.max_changes, "changes", self._scan_changes)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Replace a quarantine or other exception table with ``df`` and return the stored rows.

    These rows are filtered from a large scan, so they are rebalanced to avoid writing one small file per task.
    """
    return StoredTable(df.sparkSession, path).replace(df.hint("rebalance"))
