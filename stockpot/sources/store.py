"""Versioned Parquet tables that support a single writer and concurrent readers.

Each write goes to its own subfolder, named after the version range it covers, and is committed
once Spark writes the ``_SUCCESS`` marker::

    index/_versions/full-000000-000000-1f0c.../       full snapshot
    index/_versions/changes-000001-000001-9a2e.../    subsequent inserts, updates and deletes

Interrupted writes are therefore invisible, and existing files are never modified. Superseded
subfolders are no longer read; removing them is left to the owner's retention policy.
Parquet files in the table's root folder are version 0, which is how `PlainTable` stores its rows.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import Measured, measure
from stockpot.sources.folders import (
    list_child_names,
    exists,
    hidden_sibling_path,
    escape_glob,
    move,
    replace_folder,
)

# Tombstone column: a change with this set to true deletes its key.
DELETED = "deleted"

_FULL, _CHANGES = "full", "changes"
_VERSION = "_version"
_SUBFOLDER = re.compile(rf"({_FULL}|{_CHANGES})-(\d+)-(\d+)-\w+")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Vector elements rarely repeat, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary#vector.list.element": False,
    # Small pages let point lookups skip most of a file.
    "parquet.page.row.count.limit": 2000,
}
_MAX_LISTED_KEYS = 256


class _Subfolder(NamedTuple):
    last: int
    kind: str
    first: int
    path: str


class StoredTable:
    """A versioned table in ``folder``. Changes are upserted by ``key``, or appended without one.

    Files are sorted by ``order`` (default: the key), so filters on its first column can skip
    Parquet pages. To limit the number of subfolders a stream leaves to read, changes are compacted
    into one every ``fold_every`` versions, and those are compacted in turn (tiered compaction).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        fold_every: int = 16,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.fold_every = fold_every
        self.order = list(order or key)
        self._written: dict[str, StructType] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, optionally one lower than ``before``."""
        return bool(self._live(before))

    def replace(self, df: DataFrame) -> DataFrame:
        """Atomically replace the table contents with ``df`` and read the result back."""
        return self._scan([self._write(df, _FULL, 0, _next_version(self._live()))])

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge ``changes``, at most one per key, without rewriting the other rows.

        A ``version`` that the table has already reached is skipped, so retries are idempotent.
        """
        live_parts = self._live()
        version = _next_version(live_parts) if version is None else version
        if version < _next_version(live_parts):
            return
        span = 1
        while version and version % (span * self.fold_every) == 0:
            span *= self.fold_every
        to_compact = [
            part
            for part in live_parts
            if part.kind == _CHANGES and part.last > version - span
        ]
        df = changes.withColumn(_VERSION, F.lit(version))
        if to_compact:
            df = self._in_ranges(
                self._newest(_union_by_name(self._scan(to_compact), df))
            )
        self._write(
            df, _CHANGES, to_compact[0].first if to_compact else version, version
        )

    def compact(self) -> None:
        """Write a full snapshot with all changes applied, so that reads no longer need a join.

        The version is unchanged. If a stream writes to the table, stop it cleanly first.
        """
        self._write(
            self._in_ranges(self.read(with_deleted=True)),
            _FULL,
            0,
            self._live()[-1].last,
        )

    def read(
        self,
        before: int | None = None,
        among: DataFrame | Measured | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before version ``before``.

        ``among`` holds values for some of the key columns; other rows are filtered out in the scan.
        """
        live_parts = self._live(before)
        if not live_parts:
            raise FileNotFoundError(f"{self.folder} holds no finished table")
        lookup_keys = None if among is None else measure(among)
        pushdown_filter, join_columns = (
            (_build_pushdown_filter(lookup_keys), lookup_keys.frame.columns)
            if lookup_keys
            else (None, [])
        )

        def scan(kind: str) -> DataFrame | None:
            parts = [part for part in live_parts if part.kind == kind]
            if parts and lookup_keys:
                return lookup_join(
                    self._scan(parts).filter(pushdown_filter),
                    lookup_keys,
                    join_columns,
                    "left_semi",
                )
            return self._scan(parts) if parts else None

        df = self._apply(scan(_FULL), scan(_CHANGES))
        if with_deleted or DELETED not in df.columns:
            return df
        return df.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)

    def _apply(
        self, snapshot: DataFrame | None, changes: DataFrame | None
    ) -> DataFrame:
        if changes is None:
            return snapshot
        latest_changes = self._newest(changes).drop(_VERSION)
        if snapshot is None:
            return latest_changes
        if self.key:
            snapshot = lookup_join(
                snapshot, changes.select(*self.key).distinct(), self.key, "left_anti"
            )
        return _union_by_name(snapshot, latest_changes)

    def _newest(self, changes: DataFrame) -> DataFrame:
        if not self.key:
            return changes
        latest_row = F.max_by(F.struct(*changes.columns), _VERSION).alias("row")
        return changes.groupBy(*self.key).agg(latest_row).select("row.*")

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition long-lived rows so that each key is written to only one file."""
        return df.repartitionByRange(*self.order) if self.order else df

    def _live(self, before: int | None = None) -> list[_Subfolder]:
        """Return the committed subfolders that have not been superseded, oldest first."""
        versions_dir = f"{self.folder}/_versions"
        matches = filter(
            None, map(_SUBFOLDER.fullmatch, list_child_names(self.spark, versions_dir))
        )
        parts = (
            _Subfolder(int(m[3]), m[1], int(m[2]), f"{versions_dir}/{m[0]}")
            for m in matches
        )
        live_parts = []
        for part in [
            *sorted(parts, reverse=True),
            _Subfolder(0, _FULL, 0, self.folder),
        ]:
            if (before is None or part.last < before) and self._is_finished(part):
                live_parts.append(part)
                before = part.first
        return live_parts[::-1]

    def _is_finished(self, part: _Subfolder) -> bool:
        return part.path in self._written or exists(self.spark, f"{part.path}/_SUCCESS")

    def _write(
        self, df: DataFrame, kind: str, first_version: int, last_version: int
    ) -> _Subfolder:
        path = _version_path(self.folder, kind, first_version, last_version)
        self._save(df, path)
        self._written[path] = df.schema.toNullable()
        return _Subfolder(last_version, kind, first_version, path)

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions(*self.order) if self.order else df
        sorted_df.write.options(**_WRITE_OPTIONS).parquet(path)

    def _scan(self, parts: list[_Subfolder]) -> DataFrame:
        paths = [escape_glob(part.path) for part in parts]
        schema, *other_schemas = (self._written.get(part.path) for part in parts)
        if schema is not None and all(other == schema for other in other_schemas):
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.parquet(*paths, mergeSchema=bool(other_schemas))


class PlainTable(StoredTable):
    """A stored table whose folder any Parquet reader can open.

    `replace` and `compact` write to a staging folder and then swap it in, so the table folder is
    never partially written. The previous folder is kept in the sibling ``_<name>.history``.
    External readers see merged changes only after the next `compact`.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str] = ()):
        super().__init__(spark, folder, key)
        self._history = hidden_sibling_path(spark, folder, "history")
        self._finish_swap()

    def replace(self, df: DataFrame) -> DataFrame:
        self._publish(self._stage(df))
        return self.spark.read.schema(df.schema.toNullable()).parquet(
            escape_glob(self.folder)
        )

    def compact(self) -> None:
        all_rows = self.read(with_deleted=True)
        staging_path = self._stage(self.read())
        if DELETED in all_rows.columns:
            # Keep tombstones under _versions, which plain Parquet readers ignore.
            last_version = self._live()[-1].last
            tombstones = all_rows.filter(DELETED).withColumn(
                _VERSION, F.lit(last_version)
            )
            self._save(
                tombstones, _version_path(staging_path, _CHANGES, 1, last_version)
            )
        self._publish(staging_path)

    def _stage(self, df: DataFrame) -> str:
        staging_path = f"{self._history}/staged-{uuid.uuid4().hex[:12]}"
        self._save(df, staging_path)
        return staging_path

    def _publish(self, staging_path: str) -> None:
        move(self.spark, staging_path, f"{self._history}/next")
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete any pending folder swap, including one left by an interrupted run."""
        if exists(self.spark, pending_path := f"{self._history}/next"):
            backup_path = f"{self._history}/replaced-{uuid.uuid4().hex[:12]}"
            replace_folder(self.spark, pending_path, self.folder, keep_as=backup_path)


def read_table(spark: SparkSession, path: str, key: Sequence[str] = ()) -> DataFrame:
    """Read a stored table, falling back to plain Parquet for externally written data."""
    table = StoredTable(spark, path, key)
    return table.read() if table.exists() else spark.read.parquet(path)


def _build_pushdown_filter(lookup_keys: Measured) -> Column:
    """Build a Parquet pushdown predicate on the first column that matches all ``lookup_keys``."""
    column = F.col(lookup_keys.frame.columns[0])
    if lookup_keys.rows <= _MAX_LISTED_KEYS:
        return column.isin(
            lookup_keys.frame.select(column).toArrow().column(0).unique().to_pylist()
        )
    min_key, max_key = (
        lookup_keys.frame.agg(F.min(column), F.max(column)).toArrow().columns
    )
    return column.between(F.lit(min_key[0].as_py()), F.lit(max_key[0].as_py()))


def _version_path(folder: str, kind: str, first_version: int, last_version: int) -> str:
    return f"{folder}/_versions/{kind}-{first_version:06d}-{last_version:06d}-{uuid.uuid4().hex[:12]}"


def _next_version(live_parts: list[_Subfolder]) -> int:
    return live_parts[-1].last + 1 if live_parts else 0


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
