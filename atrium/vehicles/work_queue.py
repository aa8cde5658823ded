"""A table-backed work queue whose items move from new to picked (claimed), then to success, retry or invalid.

Cycles are append-only: status changes go to the table's change log and are merged on read. Incoming work is
looked up in the queue by key. Queues with one row per item also partition pending and settled rows separately,
so claiming a batch doesn't scan settled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    zeroifnull,
)

from atrium.functions.times import moment
from atrium.operators.frames import conform_to_schema
from atrium.operators.merge import update, anti_join_on_keys
from atrium.scratch import materialize, materialize_unless_scan
from atrium.sinks.warehouse import Metrics, Table, Transaction, Warehouse

NEW = "N"
PICKED = "P"
SUCCESS = "S"
RETRY = "E"
INVALID = "I"

# Rows left claimed by an interrupted run come first, then retries, then new work.
PICK_ORDER = (PICKED, RETRY, NEW)
OUTCOME_NAMES = {SUCCESS: "success", INVALID: "invalid", RETRY: "retry"}

PENDING_PARTITION = "pending"
STATUS_PARTITION_EXPR = (
    f"IF(ds_status IN {PICK_ORDER}, '{PENDING_PARTITION}', 'settled')"
)

PICKED_STAGE = "picked"
RESOLVED_STAGE = "resolved"
# Metadata columns stored in the change log alongside the updated row.
STATUS_CHANGE_SCHEMA = "cycle_at timestamp_ntz, stage string, status_before string"


def is_pending() -> Column:
    return col("ds_status").isin(*PICK_ORDER)


def pick_order(key: Sequence[str]) -> list[Column]:
    """Return the sort order: status priority, then newest first, with ``key`` as a deterministic tie-breaker."""
    priority = array_position(lit(list(PICK_ORDER)), col("ds_status"))
    return [priority, desc("dt_insercao"), *map(col, key)]


def get_next_batch(queue: DataFrame, key: Sequence[str], batch_size: int) -> DataFrame:
    """Return the first ``batch_size`` pending rows. A per-task top-N avoids a full sort."""
    return queue.filter(is_pending()).orderBy(*pick_order(key)).limit(batch_size)


def get_numbered_batch(
    queue: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the next batch with row numbers in ``pick_no``. The unpartitioned window covers only one batch."""
    pick_no = row_number().over(Window.orderBy(*pick_order(key)))
    return get_next_batch(queue, key, batch_size).select(
        pick_no.alias("pick_no"), *queue.columns
    )


def outcome_counts() -> list[Column]:
    return [
        count_if(col("outcome") == status).alias(name)
        for status, name in OUTCOME_NAMES.items()
    ]


@dataclass(frozen=True)
class WorkQueue:
    """A queue table whose work items are identified by the ``item`` columns. Several rows may share an item.

    ``tie_breakers`` order rows with the same status and insertion time.
    """

    table: Table
    item: tuple[str, ...]
    tie_breakers: tuple[str, ...]

    def take_over(self, warehouse: Warehouse, df: DataFrame) -> Metrics:
        """Import rows from an external queue. Existing rows keep their state."""
        with warehouse.transaction() as transaction:
            return {"rows": transaction.append_new(self.table, df)["inserted"]}

    def enqueue(
        self, transaction: Transaction, df: DataFrame, run_at: datetime
    ) -> Metrics:
        """Append rows not yet queued and return distinct, new and existing counts. ``df`` must be deduplicated."""
        key, observation = self.table.key, Observation()
        incoming = materialize(
            df.observe(observation, count("*").alias("rows")), "offered"
        )
        unmatched = anti_join_on_keys(
            incoming, transaction.near(self.table, incoming, key), key
        )
        new_rows = unmatched.withColumns(
            {"ds_status": lit(NEW), "dt_insercao": moment(run_at)}
        )
        new_count = transaction.append(
            self.table,
            conform_to_schema(new_rows, self.table.schema, fill_missing=True),
        )["rows"]
        return {
            "distinct": observation.get["rows"],
            "new": new_count,
            "existing": observation.get["rows"] - new_count,
        }

    def claim(
        self,
        warehouse: Warehouse,
        batch_size: int | None,
        run_at: datetime,
        **assignments: Column,
    ) -> DataFrame:
        """Commit the next batch (all pending rows if ``batch_size`` is None) as ``PICKED`` and return it.

        A cycle is identified by ``run_at``. Rerunning one that already claimed a batch returns its unresolved rows.
        """
        job = f"{self.table.name}_claim"
        if str(run_at) <= (last_claim := warehouse.last_run(job) or ""):
            cycle_log = materialize(
                self.status_log(warehouse).filter(col("cycle_at") == moment(run_at)),
                "batch",
            )
            if not cycle_log.isEmpty():
                current_rows = Transaction(warehouse).matching(
                    self.table, cycle_log, self.table.key
                )
                return materialize(
                    current_rows.filter(col("ds_status") == PICKED), "batch"
                )

        with warehouse.transaction(
            completes=(job, max(str(run_at), last_claim))
        ) as transaction:
            batch = transaction.read(self.table, self._live_partitions).filter(
                is_pending()
            )
            if batch_size is not None:
                batch = self._whole_items(
                    transaction, get_next_batch(batch, self.tie_breakers, batch_size)
                )
            claimed = _with_change_log_columns(batch, PICKED_STAGE, run_at).withColumns(
                assignments | {"ds_status": lit(PICKED)}
            )
            return transaction.amend(self.table, claimed).select(batch.columns)

    def settle(
        self,
        transaction: Transaction,
        batch: DataFrame,
        outcomes: DataFrame,
        reason: Column,
        run_at: datetime,
    ) -> None:
        """Set the status to ``outcome`` and the error reason to ``reason`` on all rows of each item in the batch."""
        item_outcomes = outcomes.select(*self.item, "outcome", "reason")
        target_rows = _with_change_log_columns(
            self._whole_items(transaction, batch), RESOLVED_STAGE, run_at
        )
        assignments = {"ds_status": col("outcome"), "ds_motivo_erro": reason}
        transaction.amend(
            self.table, update(target_rows, item_outcomes, self.item, assignments)
        )

    def status_log(self, warehouse: Warehouse) -> DataFrame:
        """Return the change log: each row after its update, with ``cycle_at``, ``stage`` and ``status_before``."""
        return warehouse.read(self.table.change_log).drop("is_open")

    def cycle_summary(self, warehouse: Warehouse) -> DataFrame:
        """Count each cycle's claimed rows, those reclaimed from an interrupted run, and the outcomes.

        ``pending_after`` is derived backward from the current pending count, so it includes rows enqueued later.
        """
        is_claim = col("stage") == PICKED_STAGE
        cycles = (
            self.status_log(warehouse)
            .withColumnRenamed("ds_status", "outcome")
            .groupBy("cycle_at")
            .agg(
                count_if(is_claim).alias("n_picked"),
                count_if(is_claim & (col("status_before") == PICKED)).alias(
                    "n_taken_up"
                ),
                *outcome_counts(),
            )
        )
        # The unpartitioned window holds only one row per cycle.
        later_cycles = Window.orderBy(desc("cycle_at")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        settled_later = zeroifnull(
            F.sum(col("success") + col("invalid")).over(later_cycles)
        )
        pending = warehouse.read(self.table, self._live_partitions).filter(is_pending())
        return cycles.withColumn("pending_after", settled_later + pending.count())

    def items(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*self.item)
            if self.item == self.table.key
            else df.select(*self.item).distinct()
        )

    @property
    def _live_partitions(self) -> list[str] | None:
        return (
            [PENDING_PARTITION]
            if self.table.partition_by == STATUS_PARTITION_EXPR
            else None
        )

    def _whole_items(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        """Expand a subset of the queue to all rows that share its item keys."""
        return (
            df
            if self.item == self.table.key
            else transaction.matching(
                self.table, materialize_unless_scan(df), self.item
            )
        )


def _with_change_log_columns(df: DataFrame, stage: str, run_at: datetime) -> DataFrame:
    """Add the change log metadata columns. Call this before updating the status."""
    return df.withColumns(
        {
            "cycle_at": moment(run_at),
            "stage": lit(stage),
            "status_before": col("ds_status"),
        }
    )
