"""A sink with atomic commits across multiple Parquet tables.

Every table is a folder partitioned by ``commit_number``. A commit stages its rows, moves them
into the tables and then publishes a small commit marker that makes them visible to readers. Data is
never overwritten, so a snapshot stays readable until it is expired.

A log is an append-only union of its partitions, and any Spark job can read or stream its folder. Keyed
tables are merge-on-read: each commit writes a part with only the changed rows, and the latest row per
key wins. Large parts are bucketed by key hash, so lookups read only the relevant buckets.

A store supports one writer at a time and requires a file system with atomic renames.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.sql import struct
from keyfold.plans.tables import Column, Table, schema_ddl
from keyfold.session import run_concurrently, configure_session
from keyfold.sources.folders import Folder, OwnedFolder
from keyfold.sources.layout import (
    KEY_BUCKET,
    apply_table_layout,
    bucket_bytes,
    bucket_count,
    bucket_expr,
    set_ordered_mtimes,
    repartition_by_bucket,
)
from keyfold.sources.sieve import prefilter_by_keys

COMMIT_NUMBER = "commit_number"
DELETED = "_deleted"
IS_NEW = "_is_new"
MAX_PARTS = 12

# How to filter a table by key: "exact" scans the keys up to three times, "sieve" (Bloom filter) once, "none" never.
KeyFilterMode = Literal["exact", "sieve", "none"]

# A batch at this fraction of the table's size has keys in nearly every bucket.
_BULK_FRACTION = 0.25

_MARKERS_DIR = "_commits"
_EXPIRIES_DIR = "_expiries"
_STAGING_DIR = "_staging"
_BUCKETED_SUFFIX = ".bucketed"
_NO_COMMIT = {
    "number": 0,
    "time": None,
    "tables": {},
    "parts": {},
    "appended": {},
    "written": {},
    "progress": {},
}


def _marker_name(commit_number: int, extension: str = "json") -> str:
    return f"{_MARKERS_DIR}/{commit_number:012d}.{extension}"


def _part_name(table_name: str, commit_number: int) -> str:
    return f"{table_name}/{COMMIT_NUMBER}={commit_number}"


def _stored_columns(table: Table) -> tuple[Column, ...]:
    return (
        table.columns
        + table.hidden
        + ((Column(DELETED, "boolean"),) if table.key else ())
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching ``keys_df``. If keys increase over time, a range filter lets the scan skip old files."""
    first_col, data_type = keys_df.dtypes[0]
    if data_type == "bigint":
        min_key, max_key = keys_df.selectExpr(
            f"min({first_col})", f"max({first_col})"
        ).first()
        df = df.filter(F.col(first_col).between(min_key, max_key))
    return prefilter_by_keys(df, keys_df)[0].join(
        keys_df.distinct(), keys_df.columns, "left_semi"
    )


def _finalize_commit(folder: Folder, marker: dict) -> None:
    """Move a decided commit's staged data into place and publish its marker. Safe to retry."""
    commit_number = marker["number"]
    for name in marker["written"]:
        part = _part_name(name, commit_number)
        if not folder.exists(part):
            folder.rename(
                f"{marker['staged']}/{name}{_BUCKETED_SUFFIX if part in marker.get('buckets', ()) else ''}",
                part,
            )
    folder.rename(_marker_name(commit_number, "decided"), _marker_name(commit_number))


@dataclass(frozen=True)
class Expiry:
    """Expiry result: the ``oldest`` retained snapshot, deleted folders (``freed``) and folders ``left`` to clean up."""

    oldest: int
    freed: list[str]
    left: list[str]


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, root)
        self.own_parts: dict[str, OwnedFolder] = {}

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return self.folder.path(name)

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return the snapshot at the given commit, defaulting to the latest."""
        if commit_number is None:
            commit_number = self._latest_number()
        elif commit_number < self.kept_from():
            raise LookupError(
                f"snapshot {commit_number} of {self.folder.root} has expired"
            )
        return Snapshot(
            self,
            (
                json.loads(self.folder.read_text(_marker_name(commit_number)))
                if commit_number
                else _NO_COMMIT
            ),
        )

    def read(self, name: str, hidden: bool = False) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name, hidden)

    def begin(self) -> Commit:
        """Start a commit, first recovering any decided commit that was interrupted by a crash."""
        decided_path = _marker_name(self._latest_number() + 1, "decided")
        if self.folder.exists(decided_path):
            _finalize_commit(
                self.folder, json.loads(self.folder.read_text(decided_path))
            )
        return Commit(self.snapshot())

    def create(self, tables: Iterable[Table]) -> Snapshot:
        """Create empty tables if they do not exist."""
        return self.begin().create(*tables).publish()

    def load(
        self, table_dfs: dict[Table, DataFrame], also: Iterable[Table] = ()
    ) -> Snapshot:
        """Overwrite keyed tables, creating them and the tables in ``also`` if they do not exist."""
        commit = self.begin().create(*table_dfs, *also)
        for table, df in table_dfs.items():
            commit.replace(table.name, df)
        return commit.publish()

    def seed(
        self, table_dfs: dict[Table, DataFrame], also: Iterable[Table] = ()
    ) -> Snapshot:
        """Load initial data into new keyed tables. Existing tables are left unchanged."""
        existing_tables = self.begin().base.tables
        return self.load(
            {
                table: df
                for table, df in table_dfs.items()
                if table.name not in existing_tables
            },
            also,
        )

    def compact(self, max_parts: int = MAX_PARTS) -> Snapshot:
        """Merge the newest parts of every keyed table that has more than ``max_parts``.

        A part is rewritten only once the newer parts add up to its size, so write amplification
        is logarithmic over the table's lifetime.
        """
        commit = self.begin()
        for name, parts in commit.base.parts.items():
            if len(parts) > max(max_parts, 1):
                sizes = [self.folder.size(_part_name(name, part)) for part in parts]
                candidate_indices = (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                )
                commit.merge_parts(name, keep=next(candidate_indices, len(parts) - 2))
        return commit.publish()

    def expire(self, keep: int, logs: Iterable[str] = ()) -> Expiry:
        """Retain the latest ``keep`` snapshots and, for ``logs``, only rows appended after the oldest of them.

        Unreferenced parts are deleted only if this ``Store`` instance wrote them. The library never
        deletes data from earlier runs, so those parts are returned for manual cleanup.
        """
        if keep < 1:
            raise ValueError("at least one snapshot must be kept")
        latest, logs = self.begin().base, list(logs)
        if any(latest.tables[name].key for name in logs):
            raise ValueError(f"not all of {logs} are logs")
        oldest = self.snapshot(
            max(latest.number - keep + 1, self.kept_from(), min(latest.number, 1))
        )
        # Advance the retention boundaries before deleting, so new reads cannot access expired data.
        for name, first_commit in {
            _MARKERS_DIR: oldest.number,
            **dict.fromkeys(logs, oldest.number + 1),
        }.items():
            self._keep_from(name, first_commit)
        referenced_parts = {**oldest.parts, **dict.fromkeys(logs, ())}
        stored_parts = (
            (name, int(part.rpartition("=")[2]))
            for name in referenced_parts
            for part in self.folder.names(name)
        )
        expired_parts = [
            _part_name(name, n)
            for name, n in stored_parts
            if n <= oldest.number and n not in referenced_parts[name]
        ]
        unowned_parts = [part for part in expired_parts if part not in self.own_parts]
        parts_to_delete = [
            self.own_parts.pop(part) for part in expired_parts if part in self.own_parts
        ]
        for part in parts_to_delete:
            part.remove()
        return Expiry(
            oldest.number,
            [part.root for part in parts_to_delete],
            list(map(self.path, unowned_parts)),
        )

    def kept_from(self, log_name: str = _MARKERS_DIR) -> int:
        """Return the earliest retained commit number for the given log, or for snapshots by default."""
        return max(
            map(int, self.folder.names(f"{_EXPIRIES_DIR}/{log_name}")), default=0
        )

    def _keep_from(self, log_name: str, first_commit: int) -> None:
        """Advance the retention boundary. It is stored as an empty folder's name, so one atomic rename updates it."""
        if first_commit > (current_boundary := self.kept_from(log_name)):
            self.folder.make(f"{_EXPIRIES_DIR}/{log_name}/{current_boundary}")
            self.folder.rename(
                f"{_EXPIRIES_DIR}/{log_name}/{current_boundary}",
                f"{_EXPIRIES_DIR}/{log_name}/{first_commit}",
            )

    def _latest_number(self) -> int:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(_marker_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Snapshot:
    """A store's tables as of one commit.

    ``written`` holds this commit's row count per table, and ``appended`` the cumulative row count per
    log. ``progress`` holds writer state saved with the commit, such as a streaming batch ID.
    ``buckets`` maps each bucketed part to its bucket count.
    """

    def __init__(self, store: Store, marker: dict):
        self.store = store
        self.number: int = marker["number"]
        self.time: datetime | None = marker["time"] and datetime.fromisoformat(
            marker["time"]
        )
        self.tables = {
            name: Table.from_dict(table_dict)
            for name, table_dict in marker["tables"].items()
        }
        self.parts: dict[str, list[int]] = marker["parts"]
        self.appended: dict[str, int] = marker["appended"]
        self.written: dict[str, int] = marker["written"]
        self.progress: dict = marker["progress"]
        self.buckets: dict[str, int] = marker.get("buckets", {})
        self.known_counts: dict[str, int] = marker.get("counts", {})

    def read(
        self, name: str, hidden: bool = False, near: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Read a table, including its hidden columns if ``hidden`` is set.

        Each DataFrame in ``near`` holds a subset of the key columns. If any are given, rows that match none
        of them may be filtered out, and the table's base part is scanned only once.
        """
        table = self.tables[name]
        parts = self.parts.get(name, [])
        if not table.key:
            folders = [name] if self.appended.get(name) else []
            in_commit_range = F.col(COMMIT_NUMBER).between(
                self.store.kept_from(name), self.number
            )
            df = self._scan(table, folders).filter(in_commit_range)
        elif len(parts) <= 1:
            df = self.newest(name, parts)
            df = prefilter_by_keys(df, *near)[0] if near else df
        elif near:
            base_df, changes_df = (
                prefilter_by_keys(self.newest(name, part_group), *near)[0]
                for part_group in (parts[:1], parts[1:])
            )
            df = base_df.join(changes_df, list(table.key), "left_anti").unionByName(
                changes_df
            )
        else:
            # The base (oldest) part holds most of the table, so it is only filtered, never aggregated.
            changes_df = self.newest(name, parts[1:])
            candidates_df, unchanged_df = prefilter_by_keys(
                self.newest(name, parts[:1]),
                self._versions(table, parts[1:]).select(*table.key),
            )
            df = (
                candidates_df.join(changes_df, list(table.key), "left_anti")
                .unionByName(unchanged_df)
                .unionByName(changes_df)
            )
        return self._visible(df, table, hidden)

    def count(self, name: str) -> int:
        """Return a table's row count from commit metadata, falling back to a scan if it is not tracked."""
        return (
            self.known_counts[name]
            if name in self.known_counts
            else self.read(name).count()
        )

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def find(
        self,
        name: str,
        keys_df: DataFrame,
        hidden: bool = False,
        filter_mode: KeyFilterMode = "exact",
    ) -> DataFrame:
        """Look up the rows of a keyed table that match ``keys_df``, which holds some or all key columns.

        The result may include non-matching rows unless ``filter_mode`` is ``"exact"``.
        """
        return self._visible(
            self.newest(name, self.parts.get(name, []), keys_df, filter_mode),
            self.tables[name],
            hidden,
        )

    def narrowing_for(self, name: str, batch_bytes: int) -> KeyFilterMode:
        """Choose the key filter mode for a caller that will join the lookup result to a batch of this size anyway.

        Rescanning the batch for its keys is only worthwhile if the table is larger than the batch.
        """
        table_bytes = sum(
            self._part_bytes(_part_name(name, part))
            for part in self.parts.get(name, [])
        )
        if not table_bytes or batch_bytes < table_bytes * _BULK_FRACTION:
            return "exact"
        return "sieve" if batch_bytes < table_bytes else "none"

    def _part_bytes(self, part: str) -> int:
        """Estimate a part's size without listing its buckets."""
        if part in self.buckets:
            return self.buckets[part] * bucket_bytes(self.store.spark)
        return self.store.folder.size(part)

    def newest(
        self,
        name: str,
        parts: Sequence[int],
        keys_df: DataFrame | None = None,
        filter_mode: KeyFilterMode = "exact",
    ) -> DataFrame:
        """Return the latest row per key across the given parts, including tombstones."""
        table = self.tables[name]
        df = self._versions(table, parts, keys_df if filter_mode == "exact" else None)
        if keys_df is not None and parts and filter_mode != "none":
            df = (
                _filter_by_keys(df, keys_df)
                if filter_mode == "exact"
                else prefilter_by_keys(df, keys_df)[0]
            )
        if len(parts) <= 1:
            return df.drop(COMMIT_NUMBER)
        values_expr = struct(
            column.name for column in _stored_columns(table)[len(table.key) :]
        )
        latest_df = df.groupBy(*table.key).agg(
            F.expr(f"max_by({values_expr}, {COMMIT_NUMBER}) AS _newest")
        )
        return latest_df.selectExpr(*table.key, "_newest.*")

    def _versions(
        self, table: Table, parts: Sequence[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        folders = [_part_name(table.name, part) for part in parts]
        df = self._scan(
            table, [folder for folder in folders if folder not in self.buckets]
        )
        if bucketed_folders := [folder for folder in folders if folder in self.buckets]:
            df = df.unionByName(
                self._scan_buckets(table, bucketed_folders, keys_df).drop(KEY_BUCKET)
            )
        return df

    def _scan_buckets(
        self, table: Table, parts: list[str], keys_df: DataFrame | None
    ) -> DataFrame:
        """Scan only the buckets that could contain the keys. Pruned buckets are never listed."""
        if keys_df is None or not set(table.bucket_key) <= set(keys_df.columns):
            return self._scan(table, parts)
        bucket_rows = (
            keys_df.selectExpr(bucket_expr(table, max(map(self.buckets.get, parts))))
            .distinct()
            .collect()
        )
        target_buckets = sorted(
            {
                (part, bucket % self.buckets[part])
                for (bucket,) in bucket_rows
                for part in parts
            }
        )
        folders = list(
            filter(
                self.store.folder.exists,
                (f"{part}/{KEY_BUCKET}={bucket}" for part, bucket in target_buckets),
            )
        )
        bucket_ids_sql = ", ".join(
            map(str, sorted({bucket for _, bucket in target_buckets}))
        )
        return self._scan(table, folders).filter(
            f"{KEY_BUCKET} IN ({bucket_ids_sql})" if folders else "false"
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        columns = (*_stored_columns(table), Column(COMMIT_NUMBER, "bigint"))
        if not folders:
            return (
                self.store.spark.range(0)
                .selectExpr(*(f"CAST(NULL AS {c.type}) {c.name}" for c in columns))
                .limit(0)
            )
        reader = self.store.spark.read.schema(schema_ddl(columns)).option(
            "basePath", self.store.path(table.name)
        )
        return reader.parquet(*map(self.store.path, folders))

    @staticmethod
    def _visible(df: DataFrame, table: Table, hidden: bool) -> DataFrame:
        live_df = df.filter(f"{DELETED} IS NOT TRUE") if table.key else df
        return live_df.selectExpr(
            *(
                column.name
                for column in table.columns + (table.hidden if hidden else ())
            )
        )


class Commit:
    """A set of writes made visible atomically by :meth:`publish`. ``base`` is the preceding snapshot."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.number = base.number + 1
        now = datetime.now(timezone.utc)
        self.time = (
            max(now, base.time + timedelta(microseconds=1)) if base.time else now
        )
        self.progress = copy.deepcopy(base.progress)
        self._tables = dict(base.tables)
        self._parts = dict(base.parts)
        self._writes: dict[str, DataFrame] = {}
        self._expected_bytes: dict[str, int] = {}
        self._buckets = dict(base.buckets)
        self._counts = dict(base.known_counts)

    @property
    def has_writes(self) -> bool:
        return bool(self._writes)

    def create(self, *tables: Table) -> Commit:
        """Create tables if they do not exist. Existing tables are left unchanged."""
        for table in tables:
            if table.name not in self._tables:
                self._tables[table.name] = table
                if table.key:
                    self._parts[table.name], self._counts[table.name] = [], 0
        return self

    def extend(self, table: Table) -> Commit:
        """Evolve a table's schema by appending nullable columns, which are null in existing rows."""
        old_table = self._tables[table.name]
        leading_columns = table.columns[: len(old_table.columns)]
        added_columns = table.columns[len(old_table.columns) :]
        if (table.key, leading_columns) != (
            old_table.key,
            old_table.columns,
        ) or not all(column.nullable for column in added_columns):
            raise ValueError(
                f"table {table.name} can only gain nullable columns after those that it has"
            )
        self._tables[table.name] = table
        return self

    def read(
        self, name: str, hidden: bool = False, near: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Read a table as of the base snapshot. A table created in this commit is empty."""
        return self._before().read(name, hidden, near)

    def find(
        self,
        name: str,
        keys_df: DataFrame,
        hidden: bool = False,
        filter_mode: KeyFilterMode = "exact",
    ) -> DataFrame:
        """Look up ``keys_df`` in a keyed table as of the base snapshot."""
        return self._before().find(name, keys_df, hidden, filter_mode)

    def _before(self) -> Snapshot:
        """Return the base snapshot with this commit's table definitions applied."""
        snapshot = copy.copy(self.base)
        snapshot.tables = self._tables
        return snapshot

    def append(self, name: str, df: DataFrame) -> Commit:
        """Append rows to a log."""
        return self._write(name, df, keyed=False)

    def append_new(self, name: str, df: DataFrame, dedup_cols: Sequence[str]) -> Commit:
        """Append only rows whose ``dedup_cols`` values are not already in the log, so reruns are idempotent."""
        if self.base.appended.get(name):
            df = df.join(self.read(name, hidden=True), list(dedup_cols), "left_anti")
        return self.append(name, df)

    def put(self, name: str, df: DataFrame, expected_bytes: int = 0) -> Commit:
        """Upsert full rows into a keyed table, one per key. A row whose ``_deleted`` is true deletes its key.

        The table's row count stays tracked if ``_is_new`` flags inserts and there is no ``_deleted`` column. A large
        part is written twice, first to measure its size, unless ``expected_bytes`` provides an estimate.
        """
        if IS_NEW not in df.columns or DELETED in df.columns:
            self._counts.pop(name, None)
        self._expected_bytes[name] = expected_bytes
        return self._write(name, df, keyed=True)

    def replace(self, name: str, df: DataFrame, expected_bytes: int = 0) -> Commit:
        """Overwrite a keyed table. ``expected_bytes`` avoids a second write, as in :meth:`put`."""
        is_new = f"{DELETED} IS NOT TRUE" if DELETED in df.columns else "true"
        self._write(name, df.withColumn(IS_NEW, F.expr(is_new)), keyed=True)
        self._parts[name], self._counts[name] = [], 0
        self._expected_bytes[name] = expected_bytes
        return self

    def merge_parts(self, name: str, keep: int) -> Commit:
        """Compact all but the ``keep`` oldest parts of a keyed table into a single part."""
        parts = self.base.parts[name]
        df = self.base.newest(name, parts[keep:])
        self._parts[name] = parts[:keep]
        return self._write(
            name, df if keep else df.filter(f"{DELETED} IS NOT TRUE"), keyed=True
        )

    def _write(self, name: str, df: DataFrame, keyed: bool) -> Commit:
        if name not in self._tables:
            raise LookupError(
                f"table {name} has not been created in {self.base.store.folder.root}"
            )
        table = self._tables[name]
        if bool(table.key) != keyed:
            raise ValueError(f"table {name} is {'keyed' if table.key else 'a log'}")
        if name in self._writes:
            raise ValueError(f"table {name} is already written in this commit")
        source_cols = {*df.columns, *table.column_names}
        columns = (*_stored_columns(table), Column(IS_NEW, "boolean"))
        self._writes[name] = df.selectExpr(
            *(
                f"CAST({c.name if c.name in source_cols else 'NULL'} AS {c.type}) AS {c.name}"
                for c in columns
            )
        )
        return self

    def publish(self) -> Snapshot:
        """Execute the writes and publish them atomically. A no-op commit is not recorded.

        Writes are staged concurrently, then moved into their tables sequentially,
        in the order they were added.
        """
        base, store = self.base, self.base.store
        staging = OwnedFolder(store.spark, store.path(_STAGING_DIR), "commit")
        try:
            row_counts = run_concurrently(
                store.spark, lambda name: self._stage(name, staging), self._writes
            )
            if store.folder.exists(_marker_name(self.number)):
                raise FileExistsError(
                    f"another writer made commit {self.number} in {store.folder.root}"
                )
        except Exception:
            staging.remove()
            raise
        written_counts = {
            name: count for name, count in zip(self._writes, row_counts) if count
        }
        snapshot = base
        if written_counts or (self._tables, self._parts, self.progress) != (
            base.tables,
            base.parts,
            base.progress,
        ):
            for name in (_MARKERS_DIR, *(self._tables.keys() - base.tables.keys())):
                store.folder.make(name)
            marker = self._marker(
                written_counts, staged=f"{_STAGING_DIR}/{staging.name}"
            )
            staging.write_text("marker.json", json.dumps(marker))
            # This rename is the commit point. If a crash follows, the next begin() completes the commit.
            store.folder.rename(
                f"{marker['staged']}/marker.json", _marker_name(self.number, "decided")
            )
            _finalize_commit(store.folder, marker)
            for part in (_part_name(name, self.number) for name in written_counts):
                store.own_parts[part] = staging.moved_out_to(store.path(part))
            snapshot = Snapshot(store, marker)
        staging.remove()
        return snapshot

    def _marker(self, written_counts: dict[str, int], staged: str) -> dict:
        logs = (name for name, table in self._tables.items() if not table.key)
        parts = {
            name: [*table_parts, self.number] if name in written_counts else table_parts
            for name, table_parts in self._parts.items()
        }
        live_parts = {
            _part_name(name, part)
            for name, table_parts in parts.items()
            for part in table_parts
        }
        return {
            "number": self.number,
            "time": self.time.isoformat(),
            "tables": {name: table.to_dict() for name, table in self._tables.items()},
            "parts": parts,
            "buckets": {
                part: count
                for part, count in self._buckets.items()
                if part in live_parts
            },
            "counts": self._counts,
            "appended": {
                name: self.base.appended.get(name, 0) + written_counts.get(name, 0)
                for name in logs
            },
            "written": written_counts,
            "progress": self.progress,
            "staged": staged,
        }

    def _stage(self, name: str, staging: Folder) -> int:
        table = self._tables[name]
        spark = self.base.store.spark
        observation = Observation()
        metrics = (
            F.expr("count(*) AS rows"),
            F.expr(f"count(nullif({IS_NEW}, false)) AS new"),
        )
        num_buckets = (
            bucket_count(spark, self._expected_bytes.get(name, 0))
            if table.bucket_key
            else 1
        )
        if num_buckets > 1:
            df = (
                repartition_by_bucket(self._writes[name], table, num_buckets)
                .observe(observation, *metrics)
                .drop(IS_NEW)
            )
        else:
            df = (
                apply_table_layout(self._writes[name], table)
                .observe(observation, *metrics)
                .drop(IS_NEW)
            )
            df.write.parquet(
                staging.path(name), partitionBy=list(table.partition_by) or None
            )
            if table.ordered_by:
                set_ordered_mtimes(
                    Folder(spark, staging.path(name)), int(self.time.timestamp() * 1000)
                )
            if (
                table.bucket_key
                and (num_buckets := bucket_count(spark, staging.size(name))) > 1
            ):
                df = repartition_by_bucket(
                    spark.read.schema(df.schema).parquet(staging.path(name)),
                    table,
                    num_buckets,
                )
        if num_buckets > 1:
            df.write.parquet(
                staging.path(name + _BUCKETED_SUFFIX), partitionBy=KEY_BUCKET
            )
            self._buckets[_part_name(name, self.number)] = num_buckets
        if name in self._counts:
            self._counts[name] += observation.get["new"]
        return observation.get["rows"]
