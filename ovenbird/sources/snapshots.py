"""Consistent multi-table snapshots.

A job reads one snapshot and publishes the next. It writes its outputs to new folders and then commits a single
manifest listing the folders of every table. Outputs therefore become visible atomically, data being read is never
overwritten, and a retry after an interruption starts from the same input. Unchanged tables and the existing rows
of append-only tables are referenced rather than copied.

A plain folder of ``<table>.parquet`` entries is also a snapshot, and is the initial input to a chain of jobs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by

from ovenbird import schemas
from ovenbird.functions.dates import format_month_or_unknown
from ovenbird.operators.joins import skew_safe_join
from ovenbird.session import run_concurrently
from ovenbird.sources import files
from ovenbird.sources.scratch import new_scratch_path

MANIFEST_FILE = "_manifest.json"

# An append or merge writes only its own rows. Once a tier has this many folders, they are compacted into one folder
# in the next tier, so folder count and write amplification both grow logarithmically with the number of versions.
FOLDERS_PER_TIER = 8

_VERSION, _REMOVED = "_version", "_removed"
_PARQUET_SUFFIX = ".parquet"


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table. Build it with :func:`replace`, :func:`append` or :func:`merge`."""

    rows: DataFrame
    keeps_old_rows: bool
    key: Sequence[str] = ()
    removed: Column | bool = False
    month_from: str | None = None
    format: str = "parquet"
    extra: Sequence[str] = ()


def replace(
    df: DataFrame,
    month_from: str | None = None,
    format: str = "parquet",
    extra: Sequence[str] = (),
) -> TableWrite:
    """Build a write that overwrites the table, partitioned by the month of the ``month_from`` column if given.

    A table with a declared schema keeps only its declared columns and those listed in ``extra``.
    """
    return TableWrite(
        df, keeps_old_rows=False, month_from=month_from, format=format, extra=extra
    )


def append(df: DataFrame, month_from: str | None = None) -> TableWrite:
    """Build a write that appends ``df`` to the table."""
    return TableWrite(df, keeps_old_rows=True, month_from=month_from)


def merge(df: DataFrame, *key: str, removed: Column | bool = False) -> TableWrite:
    """Build a write that upserts rows by ``key``, or deletes them where ``removed`` is true."""
    return TableWrite(df, keeps_old_rows=True, key=key, removed=removed)


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. ``additions`` counts the appends and merges since it was last replaced."""

    columns: Mapping[str, str]
    folders: Sequence[str] = ()
    monthly_folders: Sequence[str] = ()
    key: Sequence[str] = ()
    format: str = "parquet"
    additions: int = 0


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the tables, with progress metadata from the jobs that produced them."""

    spark: SparkSession
    folder: str
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    origin: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Open the snapshot published in ``folder``, falling back to plain Parquet tables if it has no manifest."""
        folder = files.qualify_path(spark, folder)
        if not is_published(spark, folder):
            plain_tables = {
                name: StoredTable(columns, [f"{folder}/{name}{_PARQUET_SUFFIX}"])
                for name, columns in schemas.TABLES.items()
            }
            return cls(spark, folder, plain_tables)
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(
            spark,
            folder,
            tables,
            manifest["progress"],
            manifest["version"],
            manifest["origin"],
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name).selectExpr(*schemas.TABLES.get(name, ["*"]))

    def read(
        self,
        name: str,
        month_filter: Column | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's current rows, including extra columns. If ``keys`` is given, return only matching rows.

        ``month_filter`` is a predicate on ``month`` (yyyy-MM) that prunes the partitions of month-partitioned tables.
        It is only an optimization: rows from other months may still be returned. The min/max range of the first
        column of ``keys`` is pushed down to the scan to skip files and pages outside it.
        """
        table = self.tables[name]
        df = self._scan(table, month_filter)
        if keys is not None:
            df = skew_safe_join(
                df.filter(_build_key_range_filter(keys)),
                keys.distinct(),
                keys.columns,
                "left_semi",
            )
        if not table.key:
            return df
        latest_df = _get_latest_records(df, table.key) if len(table.folders) > 1 else df
        return latest_df.filter(~col(_REMOVED)).drop(_VERSION, _REMOVED)

    def read_verified(self, name: str) -> DataFrame:
        """Like :meth:`read`, but raise if the files are missing a declared column instead of reading it as null."""
        for folder in self.tables[name].folders:
            schemas.conform_to_schema(self.spark.read.parquet(folder), name)
        return self.read(name)

    def publish(
        self,
        folder: str | None,
        job: str,
        writes: Mapping[str, TableWrite],
        progress: Callable[[], Mapping[str, Any]] = dict,
    ) -> Snapshot:
        """Apply ``writes`` and publish the result as a new snapshot, in scratch space if no folder is given.

        ``progress`` runs concurrently with the writes and returns updates to the progress metadata. Republishing the
        same job from the same input is a no-op. Raise ``FileExistsError`` if the folder holds any other snapshot.
        """
        folder = files.qualify_path(
            self.spark, folder or new_scratch_path(self.spark, job)
        )
        if folder == self.folder:
            raise ValueError(f"{job} cannot publish into {folder}, which it reads")
        plain_paths = [
            path
            for table in self.tables.values()
            for path in table.folders
            if path.endswith(_PARQUET_SUFFIX)
        ]
        origin = {
            "job": job,
            "input": self.folder,
            "input_changed": files.get_latest_modification_time(
                self.spark, plain_paths
            ),
        }
        if is_published(self.spark, folder):
            existing = Snapshot.open(self.spark, folder)
            if (existing.origin, existing.progress) != (
                origin,
                {**self.progress, **progress()},
            ):
                raise FileExistsError(
                    f"{folder} already holds other work: {existing.origin}"
                )
            return existing

        attempt_id = uuid4().hex[:12]
        actions = {
            name: partial(self._store, name, write, f"{folder}/{name}/{attempt_id}")
            for name, write in writes.items()
        }
        results = run_concurrently(self.spark, {**actions, MANIFEST_FILE: progress})
        updated_progress = {**self.progress, **results.pop(MANIFEST_FILE)}
        tables = {**self.tables, **results}
        manifest = {
            "origin": origin,
            "version": self.version + 1,
            "progress": updated_progress,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        files.create_text_atomically(
            self.spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=2)
        )
        return Snapshot(
            self.spark, folder, tables, updated_progress, self.version + 1, origin
        )

    def _scan(
        self, table: StoredTable, month_filter: Column | None = None
    ) -> DataFrame:
        schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in table.columns.items()
        )
        reader = self.spark.read.format(table.format).schema(schema)
        # Scan the first folder separately, because a plain table may have arbitrary partitioning.
        scans = [
            reader.load(list(folders))
            for folders in (table.folders[:1], table.folders[1:])
            if folders
        ]
        if table.monthly_folders:
            # This option lets a single scan read month partitions under multiple root paths.
            reader = reader.schema(f"{schema}, month string").option(
                "ignoreInvalidPartitionPaths", True
            )
            monthly_df = reader.load(list(table.monthly_folders))
            scans.append(
                monthly_df if month_filter is None else monthly_df.filter(month_filter)
            )
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )

    def _store(self, name: str, write: TableWrite, path: str) -> StoredTable:
        df = (
            schemas.conform_to_schema(write.rows, name, write.extra)
            if name in schemas.TABLES
            else write.rows
        )
        if write.key:
            df = df.withColumns(
                {_REMOVED: lit(write.removed), _VERSION: lit(self.version + 1)}
            )
        existing = (
            self.tables[name]
            if write.keeps_old_rows and name in self
            else StoredTable({})
        )
        additions = existing.additions + write.keeps_old_rows
        layout_key = "monthly_folders" if write.month_from else "folders"
        layout = {
            "folders": list(existing.folders),
            "monthly_folders": list(existing.monthly_folders),
        }
        if num_to_compact := min(
            _num_dirs_to_compact(additions), len(layout[layout_key])
        ):
            to_compact, layout[layout_key] = (
                layout[layout_key][-num_to_compact:],
                layout[layout_key][:-num_to_compact],
            )
            df = df.unionByName(
                self._scan(StoredTable(existing.columns, **{layout_key: to_compact}))
            )
            df = _get_latest_records(df, write.key) if write.key else df
        if write.month_from:
            writer = df.withColumn(
                "month", format_month_or_unknown(write.month_from)
            ).write.partitionBy("month")
        else:
            writer = (df.sortWithinPartitions(*write.key) if write.key else df).write
        writer.format(write.format).save(path)
        layout[layout_key].append(path)
        return StoredTable(
            dict(df.dtypes),
            **layout,
            key=list(write.key),
            format=write.format,
            additions=additions,
        )


class SnapshotStore:
    """Versioned snapshots under one root path that persist the state of an incremental job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if none has been published."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, stride = 0, 1
        while stride:
            if is_published(self.spark, self._folder(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return (
            Snapshot.open(self.spark, self._folder(version))
            if version
            else Snapshot(self.spark, self.root)
        )

    def advance(
        self, snapshot: Snapshot, writes: Mapping[str, TableWrite], **progress: Any
    ) -> Snapshot:
        """Apply ``writes`` to ``snapshot`` and publish the result as the next version."""
        return snapshot.publish(
            self._folder(snapshot.version + 1), "step", writes, lambda: progress
        )

    def _folder(self, version: int) -> str:
        return f"{self.root}/version-{version:08d}"


def is_published(spark: SparkSession, folder: str) -> bool:
    """Check whether a snapshot has been committed to ``folder``."""
    return files.exists(spark, f"{folder}/{MANIFEST_FILE}")


def build_month_filter(df: DataFrame, column: str) -> Column:
    """Build a partition filter for :meth:`Snapshot.read` that matches the months present in ``column``.

    The set collected to the driver is small, with at most one value per calendar month.
    """
    return col("month").isin(
        df.agg(collect_set(format_month_or_unknown(column))).first()[0]
    )


def _num_dirs_to_compact(additions: int) -> int:
    """Return how many of a table's latest folders to compact into append or merge number ``additions``.

    Compaction cascades through the tiers like a carry in a base-``FOLDERS_PER_TIER`` counter.
    """
    if additions == 0 or additions % FOLDERS_PER_TIER:
        return 0
    return FOLDERS_PER_TIER - 1 + _num_dirs_to_compact(additions // FOLDERS_PER_TIER)


def _build_key_range_filter(keys: DataFrame) -> Column:
    leading_key = keys.columns[0]
    return col(leading_key).between(
        *keys.agg(F.min(leading_key), F.max(leading_key)).first()
    )


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    return (
        df.groupBy(*key)
        .agg(*(max_by(column, _VERSION).alias(column) for column in value_columns))
        .select(df.columns)
    )
