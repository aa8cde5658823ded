"""Parquet tables with atomic multi-table commits.

Spark's ``overwrite`` deletes a folder before it writes, and plain Parquet has no MERGE. Every write
therefore goes to a new folder, and a small JSON manifest per commit lists the folders that make up
each table. A job that fails midway leaves only unreferenced folders. Nothing is deleted, so a
DataFrame keeps reading the snapshot it was created from.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from atrium.filesystem import Folder
from atrium.operators.frames import (
    as_struct_type,
    conform_to_schema,
    empty_frame,
    estimated_bytes,
    is_gathered,
    is_large_scan,
    coalesce_if_small,
)
from atrium.operators.latest import last_per_key
from atrium.operators.merge import (
    ACTION_COLUMN,
    merge,
    get_merge_candidates,
    get_retained_rows,
    get_new_rows,
    semi_join_on_keys,
    anti_join_on_keys,
)
from atrium.operators.seek import bloom_filter_options
from atrium.quality.keys import (
    SUSPECT_KEY_FLAG,
    KeyViolation,
    key_faults,
    flag_suspect_keys,
)
from atrium.quality.names import require_identifier
from atrium.scratch import materialize, scratch_path, scratch_scope
from atrium.sinks import catalog
from atrium.sources.sql import query_frames

# Target bucket size. A table is rebucketed once its buckets average twice this many rows.
ROWS_PER_BUCKET = 2_000_000
# Pending changes above this size are compacted into their table, so they stay small enough to broadcast on read.
OPEN_CHANGE_BYTES = 8 << 20
# An upsert goes to the change log if it would rewrite more than this many times its own size.
MAX_REWRITE_RATIO = 100
# :meth:`Transaction.join_appends` compacts partitions with more folders than this.
MAX_APPENDED_FOLDERS = 8

_PARTITION = "_partition"
_UNPARTITIONED = ""
_LOG_SUFFIX, _OPEN = "_log", "open"
_SETTINGS = "key partition_by bucket_by cluster_by nullable_key rows_move logged_with description".split()
_COMMIT_LOCK = threading.Lock()

Metrics = dict[str, Any]
# Maps each partition to its folders.
PartitionFolders = dict[str, list[str]]


class ConcurrentModificationError(RuntimeError):
    """Another run committed to the same table first. Rerunning the job starts from that commit."""


@dataclass(frozen=True)
class Table:
    """A table definition. The table reads as empty until its first write.

    A write is rejected if it would produce a duplicate ``key`` or, unless ``nullable_key`` is set, a null in one.

    Keyed writes and their validation touch only the partitions of the incoming rows. Partitions are defined
    by ``partition_by``, a SQL expression yielding a date or a plain word, and by a hash of ``bucket_by``, whose
    bucket count grows with the table. The key is unique across all partitions. If it doesn't determine the
    partition, a :attr:`key_index` maps keys to partitions. With ``rows_move``, intended for low-cardinality
    partitions such as statuses, every partition is searched instead.

    A table used mostly in joins can instead set ``cluster_by``, a SQL expression for its join key; see
    :meth:`Transaction.in_catalog`. Small changes to a bucketed table go to its :attr:`change_log`. Setting
    ``logged_with``, the metadata columns of a change, enables the log for any keyed table and retains it permanently.

    The ``description`` and the column ``comments`` are stored with the table.
    """

    name: str
    columns: str | StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    nullable_key: bool = False
    rows_move: bool = False
    logged_with: str | None = None
    description: str | None = None
    comments: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        require_identifier(self.name)
        if self.cluster_by and (self.partition_by or self.bucket_by):
            raise ValueError(f"{self.name} cannot be both clustered and partitioned")
        if self.rows_move and not set(self.bucket_by) <= set(self.key):
            raise ValueError(
                f"the rows of {self.name} move, so its key must decide their bucket"
            )

    @classmethod
    def stored_as(cls, name: str, entry: Mapping[str, Any]) -> Table:
        settings = {
            setting: entry[setting] for setting in _SETTINGS if setting in entry
        }
        tuple_settings = {
            setting: tuple(value)
            for setting, value in settings.items()
            if isinstance(value, list)
        }
        return cls(
            name, StructType.fromJson(entry["schema"]), **settings | tuple_settings
        )

    @cached_property
    def schema(self) -> StructType:
        def with_comment(column: StructField) -> StructField:
            comment = (
                {"comment": self.comments[column.name]}
                if column.name in self.comments
                else {}
            )
            return StructField(
                column.name, column.dataType, metadata=column.metadata | comment
            )

        return StructType(list(map(with_comment, as_struct_type(self.columns))))

    @cached_property
    def placing_columns(self) -> set[str]:
        """The columns that determine a row's partition."""
        tokens = {
            token.strip("`")
            for token in re.findall(r"`[^`]*`|\w+", (self.partition_by or "").lower())
        }
        return {
            *(name for name in self.schema.names if name.lower() in tokens),
            *self.bucket_by,
        }

    @cached_property
    def key_index(self) -> Table | None:
        """An index table, bucketed by key, that maps each key to its row's partitioning columns."""
        if not self.key or self.rows_move or self.placing_columns <= set(self.key):
            return None
        columns = StructType(
            [
                column
                for column in self.schema
                if column.name in {*self.key, *self.placing_columns}
            ]
        )
        return Table(
            f"{self.name}_keys",
            columns,
            self.key,
            bucket_by=self.key,
            nullable_key=self.nullable_key,
        )

    @cached_property
    def change_log(self) -> Table | None:
        """A log table holding the post-image of every updated row, sequenced by ``change_no``."""
        if not self.key or not (self.bucket_by or self.logged_with):
            return None
        metadata_ddl = ", ".join(
            filter(None, [self.logged_with, "change_no bigint, is_open boolean"])
        )
        columns = StructType([*self.schema, *as_struct_type(metadata_ddl)])
        return Table(
            self.name + _LOG_SUFFIX,
            columns,
            partition_by=f"IF(is_open, '{_OPEN}', 'folded')",
        )

    def bucket(self, n_buckets: int) -> Column:
        hashed = xxhash64(
            *(col(name).cast(self.schema[name].dataType) for name in self.bucket_by)
        )
        return pmod(hashed, lit(n_buckets)).cast("string")

    def partition(self, n_buckets: int) -> Column | None:
        """Return each row's partition name, such as ``2025-11-10`` or ``pending.7``, or ``None`` if unpartitioned."""
        if self.cluster_by or (not self.partition_by and n_buckets == 1):
            return None
        value = expr(
            f"coalesce(CAST({self.partition_by} AS STRING), 'none')"
            if self.partition_by
            else "'bucket'"
        )
        return (
            value if n_buckets == 1 else concat_ws(".", value, self.bucket(n_buckets))
        )


def weekly_partition_expr(time_column: str) -> str:
    """Return a weekly ``partition_by`` expression, for tables whose changes affect the last few days."""
    return f"trunc(CAST({time_column} AS DATE), 'week')"


class Warehouse:
    """A collection of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts as long as the Spark application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def read(
        self, table: Table | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest committed version of a table; see :meth:`Transaction.read`."""
        return Transaction(self).read(table, partitions)

    def query(self, sql: str, **parameters: Any) -> DataFrame:
        """Run a SQL query with ``:name`` parameters against a consistent snapshot of the stored tables."""
        return query_frames(self.spark, sql, self.tables_in(sql), parameters)

    def tables_in(self, sql: str) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the stored tables whose names appear in ``sql``."""
        names = self.table_names()
        snapshot = Transaction(self)
        return {name: snapshot.read(name) for name in names if name in sql.lower()}

    @contextmanager
    def transaction(
        self, completes: tuple[str, object] | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an error.

        ``completes`` identifies a job and its run, such as a run time or a batch number. It is stored in the
        same commit, so a restarted job can tell whether that run took effect.
        """
        transaction = Transaction(self, completes)
        yield transaction
        transaction.commit()

    def has_completed(self, job: str, run: object) -> bool:
        """Return whether ``run`` is the last committed run of ``job``."""
        return self.last_run(job) == str(run)

    def last_run(self, job: str) -> str | None:
        return self.last_commit()["runs"].get(job)

    def declaration(self, name: str) -> Table:
        """Return a table's definition as of its last write."""
        return Table.stored_as(name, self.last_commit()["tables"][name])

    def table_names(self) -> list[str]:
        return sorted(self.last_commit()["tables"])

    def last_commit(self) -> dict[str, Any]:
        name = self.folder.last_name("_commits/*.json")
        if name is None:
            return {"version": 0, "tables": {}, "runs": {}}
        return json.loads(self.folder.read_text(f"_commits/{name}"))


class Transaction:
    """Reads from one warehouse snapshot and stages writes for the next commit.

    Writes run eagerly and are visible to later reads in the transaction. Different tables may be written
    from different threads. Writes return their ``rows`` count and any aggregates passed as ``metrics``,
    observed during the write without a second pass.
    """

    def __init__(
        self, warehouse: Warehouse, completes: tuple[str, object] | None = None
    ):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._base = warehouse.last_commit()
        self._changes: dict[str, dict[str, Any]] = {"tables": {}, "runs": {}}
        self._compared: dict[
            tuple[str, DataFrame], tuple[Table, object, dict[str, int]]
        ] = {}
        if completes:
            job, run = completes
            self._changes["runs"][job] = str(run)

    def read(
        self, table: Table | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A partition name without a bucket selects all its buckets.

        A table passed by name must already have been written.
        """
        name = table if isinstance(table, str) else table.name
        entry = self._entry(name)
        if entry is None and isinstance(table, str):
            raise KeyError(f"no table named {name!r}")
        selected = (
            folders
            for value, folders in self._folders(name).items()
            if _partition_matches(value, partitions)
        )
        stored_table = Table.stored_as(name, entry) if entry else table
        rows = self._open(stored_table.schema, selected)
        if (changes := self._open_changes(stored_table)) is None:
            return rows
        partition_filter = _partition_matches_expr(
            stored_table.partition(self.buckets(stored_table)), partitions
        )
        return anti_join_on_keys(rows, changes, stored_table.key).union(
            _latest(stored_table, changes).filter(partition_filter)
        )

    def in_catalog(self, table: Table) -> AbstractContextManager[DataFrame]:
        """Expose a clustered table to Spark's planner, bucketed by ``cluster_key``, for the duration of a block.

        Joins and aggregations on that key avoid a shuffle; a join needs the same number of :meth:`buckets` on both sides.
        """
        self._require_same_layout(table)
        root = self._warehouse.folder
        paths = [
            root.child(folder)
            for folder in self._folders(table.name).get(_UNPARTITIONED, [])
        ]
        schema = self.read(table).schema
        return catalog.bucketed_table(
            self.spark, schema, root.child(table.name), paths, self.buckets(table)
        )

    def matching(self, table: Table, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``rows`` on the ``on`` columns, pruning partitions where possible."""
        return semi_join_on_keys(
            self.read(table, self._partitions_to_search(table, rows, set(on))), rows, on
        )

    def near(self, table: Table, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return a superset of the :meth:`matching` rows, for a later join that filters out the rest."""
        return get_merge_candidates(
            self.read(table, self._partitions_to_search(table, rows, set(on))), rows, on
        )

    def unstored(self, table: Table, rows: DataFrame) -> DataFrame:
        """Materialize and return the ``rows`` whose key is not in the table, keeping all their columns."""
        rows = materialize(rows)
        if not self.partitions(table):
            return rows
        return materialize(
            anti_join_on_keys(rows, self.near(table, rows, table.key), table.key)
        )

    def key_faults(self, table: Table, rows: DataFrame) -> dict[str, int]:
        """Run :func:`atrium.quality.keys.key_faults` against a table, caching the result until the table changes."""
        state = table, self._entry(table.name)
        if self._compared.get((table.name, rows), ())[:2] != state:
            lookup_table = table.key_index if self._is_indexed(table) else table
            key_schema = StructType([table.schema[name] for name in table.key])
            keys = conform_to_schema(rows, key_schema)
            partitions = (
                self._partitions_to_search(lookup_table, keys, set(table.key))
                if lookup_table.partition_by
                else None
            )
            existing = conform_to_schema(
                self.read(lookup_table, partitions), key_schema, fill_missing=True
            )
            self._compared[table.name, rows] = *state, key_faults(
                keys, existing, table.key, table.nullable_key
            )
        return dict(self._compared[table.name, rows][-1])

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str] | None:
        """Return the partitions that ``rows`` belong to, or ``None`` (meaning all) for an unpartitioned table."""
        if (partition := table.partition(self.buckets(table))) is None:
            return None
        return rows.agg(collect_set(partition)).first()[0]

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._folders(table.name))

    def buckets(self, table: Table) -> int:
        return (self._entry(table.name) or {}).get("buckets", 1)

    def changed_partitions(self, table: Table) -> list[str]:
        """Return the partitions that this transaction has written rows to."""
        base_folders = self._base["tables"].get(table.name, {}).get("partitions", {})
        return [
            value
            for value, folders in self._folders(table.name).items()
            if folders != base_folders.get(value)
        ]

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        return self._put(table, rows, partitions, metrics)

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> Metrics:
        """Append rows. Newly declared columns are added to the stored schema and are null for existing rows."""
        if table.key and is_large_scan(rows):
            _raise_on_violations(table, self.key_faults(table, rows))
        return self.replace(table, rows, partitions=(), **metrics)

    def append_new(self, table: Table, rows: DataFrame) -> Metrics:
        """Insert the rows, one per key, whose key is not stored yet, and return the ``inserted`` count."""
        if not self.partitions(table):
            return {"inserted": self.append(table, rows)["rows"]}
        with self._located(table, rows) as (incoming, affected_partitions):
            new_rows = get_new_rows(
                coalesce_if_small(self.read(table, affected_partitions)),
                incoming,
                table.key,
            )
            return {
                "inserted": self._put(table, new_rows, (), {}, is_matched=True)["rows"]
            }

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        newer_by: Sequence[str | Column] = (),
        add_up: Sequence[str] = (),
    ) -> Metrics:
        """Merge rows, one per key, into the table and return the ``inserted`` and ``updated`` counts.

        See :func:`atrium.operators.merge.merge` for the merge semantics.
        """
        if not self.partitions(table):
            return {"inserted": self.append(table, rows)["rows"], "updated": 0}
        if not newer_by and not add_up and is_large_scan(rows):
            return self._overwrite(table, rows)
        actions = {
            action: col(ACTION_COLUMN) == action for action in ("inserted", "updated")
        }
        counts = {action: count_if(condition) for action, condition in actions.items()}
        with self._located(table, rows) as (incoming, affected_partitions):
            existing = conform_to_schema(
                coalesce_if_small(self.read(table, affected_partitions)),
                table.schema,
                fill_missing=True,
            )
            log_threshold_bytes = min(
                OPEN_CHANGE_BYTES, estimated_bytes(existing) // MAX_REWRITE_RATIO
            )
            if not table.change_log or estimated_bytes(incoming) >= log_threshold_bytes:
                merged = merge(existing, incoming, table.key, newer_by, add_up)
                observed = self._put(
                    table, merged, affected_partitions, counts, is_matched=True
                )
                return {action: observed[action] for action in counts}
            merged = materialize(
                merge(
                    semi_join_on_keys(existing, incoming, table.key),
                    incoming,
                    table.key,
                    newer_by,
                    add_up,
                )
            )
            return {
                "inserted": self._put(
                    table, merged.filter(actions["inserted"]), (), {}, is_matched=True
                )["rows"],
                "updated": self.amend(table, merged.filter(actions["updated"])).count(),
            }

    def amend(self, table: Table, rows: DataFrame) -> DataFrame:
        """Update existing keys by appending ``rows``, one per key, to the change log, and return the logged rows.

        The log is merged on read, so the base files are not rewritten until it is large enough to :meth:`fold`.
        """
        entry = self._entry(table.name) or {}
        change_no = entry.get("changes", 0) + 1
        log_rows = rows.withColumns({"change_no": lit(change_no), "is_open": lit(True)})
        if not self.append(
            table.change_log,
            conform_to_schema(log_rows, table.change_log.schema, fill_missing=True),
        )["rows"]:
            return empty_frame(self.spark, table.change_log.schema)
        self._changes["tables"][table.name] = entry | {
            "changes": change_no,
            "logged_with": table.logged_with,
        }
        changes = self._open_changes(table)
        if estimated_bytes(changes) > OPEN_CHANGE_BYTES:
            self.fold(table)
        return changes.filter(col("change_no") == change_no)

    def fold(self, table: Table) -> None:
        """Compact the pending change log entries into the table's base files."""
        if (changes := self._open_changes(table)) is None:
            return
        history = changes if table.logged_with else changes.limit(0)
        log_table = Table.stored_as(
            table.name + _LOG_SUFFIX, self._entry(table.name + _LOG_SUFFIX)
        )
        self.replace(log_table, history.withColumn("is_open", lit(False)), [_OPEN])
        with self._located(table, _latest(table, changes)) as (
            latest,
            affected_partitions,
        ):
            existing = conform_to_schema(
                self.read(table, affected_partitions), table.schema, fill_missing=True
            )
            self.replace(
                table,
                anti_join_on_keys(existing, latest, table.key).union(latest),
                affected_partitions,
            )

    def rebucket(self, table: Table, n_buckets: int) -> None:
        """Redistribute a table's rows across ``n_buckets`` buckets."""
        if n_buckets != self.buckets(table):
            rows = self._open(table.schema, self._folders(table.name).values())
            written, observed = self._write(table, rows, n_buckets, {})
            self._note(table, written, {}, n_buckets, observed["rows"])

    def join_appends(self, table: Table) -> None:
        """Compact the small folders left by appends, for a table that every batch both reads and appends to.

        A folder larger than all later ones combined is kept, so a row is rewritten only once its folder would double.
        """
        folders = self._folders(table.name)
        fragmented = {
            value: paths
            for value, paths in folders.items()
            if len(paths) > MAX_APPENDED_FOLDERS
        }
        if not fragmented:
            return
        entry = self._entry(table.name)
        n_buckets = self.buckets(table)
        stored_table = Table.stored_as(table.name, entry)
        kept = dict(folders)
        to_compact = []
        for value, paths in fragmented.items():
            sizes = list(map(self._warehouse.folder.size_of, paths))
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(paths),
            )
            kept[value] = paths[:start]
            to_compact += paths[start:]
        if to_compact:
            rows = self._open(stored_table.schema, [to_compact])
            written, _ = self._write(
                stored_table,
                rows.hint("rebalance") if _UNPARTITIONED in kept else rows,
                n_buckets,
                {},
            )
            self._note(stored_table, written, kept, n_buckets, entry.get("rows", 0))

    def commit(self) -> None:
        """Commit the changes on top of any concurrent commits to other tables."""
        while any(self._changes.values()):
            with _COMMIT_LOCK:
                next_commit = self._applied_to(self._warehouse.last_commit())
                try:
                    name = f"_commits/{next_commit['version']:012d}.json"
                    self._warehouse.folder.publish_text(name, json.dumps(next_commit))
                except FileExistsError:
                    continue
            self._base, self._changes = next_commit, {"tables": {}, "runs": {}}

    def _overwrite(self, table: Table, rows: DataFrame) -> Metrics:
        """Bulk :meth:`upsert` rows that always replace their matches, so no staging or row-level merge is needed."""
        violations = self.key_faults(table, rows)
        n_updated = violations.pop("stored_keys")
        _raise_on_violations(table, violations)
        rows = conform_to_schema(rows, table.schema)
        affected_partitions = self.partitions_of(table, rows)
        skips_partitions = affected_partitions is not None and not set(
            self.partitions(table)
        ) <= set(affected_partitions)
        if skips_partitions and not table.placing_columns <= set(table.key):
            affected_partitions = self._partitions_holding(table, rows)
        existing = conform_to_schema(
            self.read(table, affected_partitions), table.schema, fill_missing=True
        )
        n_existing = existing.count()
        with scratch_scope(self.spark):
            merged = (
                rows
                if n_updated == n_existing
                else rows.union(get_retained_rows(existing, rows, table.key))
            )
            return {
                "inserted": self.replace(table, merged, affected_partitions)["rows"]
                - n_existing,
                "updated": n_updated,
            }

    def _put(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] | None,
        metrics: dict[str, Column],
        is_matched: bool = False,
        known_rows: int = 0,
    ) -> Metrics:
        """Implement :meth:`replace`. ``is_matched`` skips validating :meth:`_located` rows already matched to stored keys.

        ``known_rows`` is a lower bound on the row count, so a full overwrite can size its buckets without a second write.
        """
        if partitions is None or len(partitions):
            self.fold(table)
        kept = {
            value: folders
            for value, folders in self._folders(table.name).items()
            if not _partition_matches(value, partitions)
        }
        if kept:
            self._require_same_layout(table)
        n_buckets = self.buckets(table) if table.bucket_by or table.cluster_by else 1
        if (
            table.bucket_by
            and not kept
            and known_rows >= 2 * n_buckets * ROWS_PER_BUCKET
        ):
            n_buckets = known_rows // ROWS_PER_BUCKET
        if table.key and not table.key_index and not is_matched:
            key_metrics = {SUSPECT_KEY_FLAG: count_if(SUSPECT_KEY_FLAG)}
            written, observed = self._write(
                table, _flag_suspect_keys(table, rows), n_buckets, metrics | key_metrics
            )
            self._check_key(table, written, kept, observed.pop(SUSPECT_KEY_FLAG))
        else:
            written, observed = self._write(table, rows, n_buckets, metrics)
            if table.key_index:
                self._update_index(table, written, kept, observed["rows"])

        # Replaced rows aren't subtracted, so this is an upper bound. Count exactly only if it would trigger rebucketing.
        n_rows = observed["rows"] + (
            self._entry(table.name).get("rows", 0) if kept else 0
        )
        may_need_rebucket = (
            table.bucket_by or table.cluster_by
        ) and n_rows >= 2 * n_buckets * ROWS_PER_BUCKET
        if may_need_rebucket and kept:
            n_rows = observed["rows"] + self._open(table.schema, kept.values()).count()
        self._note(table, written, kept, n_buckets, n_rows)
        if may_need_rebucket and n_rows >= 2 * n_buckets * ROWS_PER_BUCKET:
            self.rebucket(table, n_rows // ROWS_PER_BUCKET)
        return observed

    def _applied_to(self, latest_commit: dict[str, Any]) -> dict[str, Any]:
        next_commit = {"version": latest_commit["version"] + 1}
        for section, changes in self._changes.items():
            for name in changes:
                if latest_commit[section].get(name) != self._base[section].get(name):
                    raise ConcurrentModificationError(name)
            next_commit[section] = {**latest_commit[section], **changes}
        return next_commit

    def _entry(self, name: str) -> dict[str, Any] | None:
        return self._changes["tables"].get(name) or self._base["tables"].get(name)

    def _folders(self, name: str) -> dict[str, list[str]]:
        entry = self._entry(name)
        return entry["partitions"] if entry else {}

    def _open(
        self, schema: StructType, folder_groups: Iterable[list[str]]
    ) -> DataFrame:
        paths = [
            self._warehouse.folder.child(folder)
            for group in folder_groups
            for folder in group
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _require_same_layout(self, table: Table) -> None:
        """Raise if the stored and declared layouts differ, since lookups would search the wrong partitions."""
        stored_table = (
            Table.stored_as(table.name, entry)
            if (entry := self._entry(table.name))
            else table
        )
        if any(
            getattr(stored_table, attr) != getattr(table, attr)
            for attr in ("partition_by", "bucket_by", "cluster_by")
        ):
            raise ValueError(
                f"{table.name} is stored in another layout than it now declares; replace it whole"
            )

    def _open_changes(self, table: Table) -> DataFrame | None:
        """Return the logged changes not yet compacted into the base files, or ``None`` if there are none."""
        was_amended = "changes" in (self._entry(table.name) or {})
        has_pending_changes = was_amended and _OPEN in self._folders(
            table.name + _LOG_SUFFIX
        )
        return (
            self.read(table.name + _LOG_SUFFIX, [_OPEN])
            if has_pending_changes
            else None
        )

    def _partitions_to_search(
        self, table: Table, rows: DataFrame, on: set[str]
    ) -> list[str] | None:
        """Return the partitions that could contain a match for ``rows`` on the ``on`` columns."""
        if table.placing_columns <= on:
            return self.partitions_of(table, rows)
        if self._is_indexed(table) and on >= set(table.key):
            index_rows = self.matching(table.key_index, rows, table.key)
            if (changes := self._open_changes(table)) is not None:
                index_rows = index_rows.union(
                    semi_join_on_keys(changes, rows, table.key).select(
                        index_rows.columns
                    )
                )
            return self.partitions_of(table, index_rows)
        if self.buckets(table) == 1 or not on >= set(table.bucket_by):
            return None
        buckets = set(
            rows.agg(collect_set(table.bucket(self.buckets(table)))).first()[0]
        )
        return [
            partition
            for partition in self.partitions(table)
            if partition.partition(".")[2] in buckets
        ]

    def _partitions_holding(self, table: Table, rows: DataFrame) -> list[str] | None:
        """Return the partitions containing the keys of ``rows``, when the key doesn't determine the partition."""
        if self._is_indexed(table):
            return self._partitions_to_search(table, rows, set(table.key))
        return self.partitions_of(table, self.matching(table, rows, table.key))

    def _is_indexed(self, table: Table) -> bool:
        return bool(table.key_index and self._entry(table.key_index.name))

    def _update_index(
        self,
        table: Table,
        written: PartitionFolders,
        kept: PartitionFolders,
        n_written: int,
    ) -> None:
        """Apply added and removed keys to the index. Validating the index's key also validates the table's."""
        index = table.key_index
        dropped = [
            folders
            for value, folders in self._folders(table.name).items()
            if value not in kept
        ]
        added = self._open(index.schema, written.values())
        removed = self._open(index.schema, dropped)
        if not kept or not self._is_indexed(table):
            self._put(
                index,
                added.union(self._open(index.schema, kept.values())),
                None,
                {},
                known_rows=n_written,
            )
        elif not dropped:
            self.replace(index, added, partitions=())
        else:
            with self._located(index, removed.exceptAll(added)) as (
                stale_entries,
                affected_partitions,
            ):
                retained = anti_join_on_keys(
                    self.read(index, affected_partitions), stale_entries, index.key
                )
                self.replace(
                    index, retained.union(added.exceptAll(removed)), affected_partitions
                )

    def _check_key(
        self,
        table: Table,
        written: PartitionFolders,
        kept: PartitionFolders,
        n_suspect: int,
    ) -> None:
        """Validate the written keys against each other if any are suspect, and against stored keys that could conflict."""

        def get_conflict_scope(partition: str) -> str:
            return partition.partition(".")[2] if table.rows_move else partition

        affected_scopes = set(map(get_conflict_scope, written))
        existing_folders = [
            folders
            for value, folders in kept.items()
            if get_conflict_scope(value) in affected_scopes
        ]
        if n_suspect or existing_folders:
            _validate_keys(
                table,
                self._open(table.schema, written.values()),
                self._open(table.schema, existing_folders),
            )

    def _note(
        self,
        table: Table,
        written: PartitionFolders,
        kept: PartitionFolders,
        n_buckets: int,
        n_rows: int,
    ) -> None:
        entry = self._entry(table.name) or {}
        # Preserve existing columns if any rows are retained; a full overwrite uses the declared schema.
        old_schema = StructType.fromJson(entry["schema"]) if kept else StructType()
        schema = StructType(
            [
                *old_schema,
                *(
                    column
                    for column in table.schema
                    if column.name not in old_schema.names
                ),
            ]
        )
        self._changes["tables"][table.name] = entry | {
            "schema": schema.jsonValue(),
            **json.loads(
                json.dumps({setting: getattr(table, setting) for setting in _SETTINGS})
            ),
            "buckets": n_buckets,
            "rows": n_rows,
            "partitions": {
                value: kept.get(value, []) + written.get(value, [])
                for value in kept | written
            },
        }

    @contextmanager
    def _located(
        self, table: Table, rows: DataFrame
    ) -> Iterator[tuple[DataFrame, list[str] | None]]:
        """Stage the rows, check for duplicate keys, and yield them with the partitions that may contain their keys."""
        flagged_schema = StructType(
            [*table.schema, StructField(SUSPECT_KEY_FLAG, BooleanType())]
        )
        rows = conform_to_schema(_flag_suspect_keys(table, rows), flagged_schema)
        partition = table.partition(self.buckets(table))
        observation = Observation()
        aggregates = [count_if(SUSPECT_KEY_FLAG).alias(SUSPECT_KEY_FLAG)]
        if (
            is_partitioned_by_key := partition is not None
            and table.placing_columns <= set(table.key)
        ):
            aggregates.append(collect_set(partition).alias("partitions"))
        with scratch_scope(self.spark):
            staged = coalesce_if_small(
                materialize(
                    rows.observe(observation, *aggregates).drop(SUSPECT_KEY_FLAG)
                )
            )
            if table.key and not table.key_index and observation.get[SUSPECT_KEY_FLAG]:
                _validate_keys(table, staged)
            if partition is None:
                yield staged, None
            elif is_partitioned_by_key:
                yield staged, list(observation.get["partitions"])
            else:
                yield staged, self._partitions_holding(table, staged)

    def _write(
        self, table: Table, rows: DataFrame, n_buckets: int, metrics: dict[str, Column]
    ) -> tuple[PartitionFolders, Metrics]:
        """Write rows to a new folder, and return each partition's folder and the observed metrics."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        root = self._warehouse.folder
        observation = Observation()
        aggregates = [
            value.alias(name) for name, value in {"rows": count("*"), **metrics}.items()
        ]
        use_bloom_filter = table.bucket_by or table.cluster_by
        options = (
            bloom_filter_options(table.schema, table.bucket_by or table.key)
            if use_bloom_filter
            else {}
        )

        def prepare_output(df: DataFrame, *layout_columns: str) -> DataFrame:
            schema = StructType(
                [*table.schema, *(df.schema[name] for name in layout_columns)]
            )
            conformed = conform_to_schema(df.observe(observation, *aggregates), schema)
            return (
                conformed.sortWithinPartitions(*layout_columns, *table.bucket_by)
                if table.bucket_by
                else conformed
            )

        if (partition := table.partition(n_buckets)) is not None:
            partitioned = rows.withColumn(_PARTITION, partition)
            if not is_gathered(rows):
                # Without a rebalance, every task would write a file to every partition. Skewed partitions are still split.
                partitioned = partitioned.hint("rebalance", _PARTITION)
            prepare_output(partitioned, _PARTITION).write.options(**options).parquet(
                root.child(folder), partitionBy=_PARTITION
            )
            written = root.names(f"{folder}/{_PARTITION}=*")
            return {
                name.partition("=")[2]: [f"{folder}/{name}"] for name in written
            }, observation.get
        if table.cluster_by:
            partitioned = catalog.cluster_by_bucket(
                rows, expr(table.cluster_by), n_buckets
            )
            catalog.write_buckets(
                prepare_output(partitioned, catalog.CLUSTER_KEY),
                root.child(folder),
                n_buckets,
                options,
            )
        else:
            prepare_output(rows).write.options(**options).parquet(root.child(folder))
        return (
            {_UNPARTITIONED: [folder]} if observation.get["rows"] else {}
        ), observation.get


def _flag_suspect_keys(table: Table, rows: DataFrame) -> DataFrame:
    return flag_suspect_keys(
        rows, [table.schema[name] for name in table.key], table.nullable_key
    )


def _validate_keys(
    table: Table, incoming: DataFrame, existing: DataFrame | None = None
) -> None:
    _raise_on_violations(
        table,
        key_faults(
            incoming,
            incoming.limit(0) if existing is None else existing,
            table.key,
            table.nullable_key,
        ),
    )


def _raise_on_violations(table: Table, violations: Mapping[str, int]) -> None:
    if causes := ", ".join(
        f"{violation.replace('_', ' ')}: {n}"
        for violation, n in violations.items()
        if n
    ):
        raise KeyViolation(
            f"the write to {table.name} breaks its key ({', '.join(table.key)}); {causes}"
        )


def _latest(table: Table, changes: DataFrame) -> DataFrame:
    """Return the latest logged row for each key, conformed to the table's schema."""
    return conform_to_schema(
        last_per_key(changes, table.key, ["change_no"]), table.schema, fill_missing=True
    )


def _partition_matches(partition: str, names: Collection[str] | None) -> bool:
    return names is None or partition in names or partition.partition(".")[0] in names


def _partition_matches_expr(
    partition: Column | None, names: Collection[str] | None
) -> Column:
    """Build the column expression equivalent of :func:`_partition_matches`."""
    if partition is None or names is None:
        return lit(_partition_matches(_UNPARTITIONED, names))
    return partition.isin(*names) | substring_index(partition, ".", 1).isin(*names)
