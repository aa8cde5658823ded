"""Run a sequence of writes, reporting key constraint violations without aborting the remaining writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from atrium.operators.frames import literal_frame
from atrium.quality.keys import KeyViolation
from atrium.runs import log
from atrium.scratch import materialize_unless_scan, scratch_scope
from atrium.sinks.warehouse import Table, Transaction, Warehouse

_REPORT_SCHEMA = """
    write_no int, rows_offered bigint, null_key_rows bigint, repeated_keys bigint, stored_keys bigint,
    status string, rows_after bigint, cause string"""


class Write(NamedTuple):
    """A pending table write. ``how`` is a :class:`Transaction` method, such as ``Transaction.upsert``."""

    how: Callable[[Transaction, Table, DataFrame], object]
    table: Table
    rows: DataFrame


def try_writes(warehouse: Warehouse, writes: Iterable[Write]) -> DataFrame:
    """Commit each write separately and report its key violation counts, status and resulting table row count."""
    outcomes = [
        (write_no, *_audit_and_commit(warehouse, write))
        for write_no, write in enumerate(writes, 1)
    ]
    return literal_frame(warehouse.spark, outcomes, _REPORT_SCHEMA)


def try_commit(warehouse: Warehouse, write: Write) -> str | None:
    """Commit a write in its own transaction. On a key violation, log and return the error message."""
    try:
        with warehouse.transaction() as transaction:
            write.how(transaction, write.table, write.rows)
    except KeyViolation as violation:
        log.warning("%s", violation)
        return str(violation)
    return None


def _audit_and_commit(warehouse: Warehouse, write: Write) -> tuple:
    """Audit and attempt a write, computing the input and key check once for both the report and the write."""
    violation_counts = {}

    def audit_and_write(transaction: Transaction, table: Table, df: DataFrame) -> None:
        violation_counts.update(transaction.key_faults(table, df))
        write.how(transaction, table, df)

    with scratch_scope(warehouse.spark):
        input_df = materialize_unless_scan(write.rows, "offered")
        n_rows = input_df.count()
        error = try_commit(warehouse, Write(audit_and_write, write.table, input_df))
    return (
        n_rows,
        *violation_counts.values(),
        "refused" if error else "published",
        warehouse.read(write.table).count(),
        error,
    )
