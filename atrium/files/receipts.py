"""Load receipt file drops into a typed table. Invalid records are quarantined without failing their file."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from atrium.files import drop_files
from atrium.functions.numbers import parse_amount
from atrium.functions.times import parse_timestamp
from atrium.operators.frames import union_all
from atrium.operators.latest import last_per_key
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import cached, materialize_blocks
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.uploads import UPLOAD_ORDER

CATEGORY = "notas_fiscais"

# Maps each target column to its header name in the source files.
SOURCE_COLUMNS = {
    "id_nota": "ID_NOTA",
    "id_cliente": "ID_CLIENTE",
    "loja": "LOJA",
    "valor_total": "VALOR_TOTAL",
    "data_emissao": "DATA_EMISSÃO",
}
VERSION_ORDER = (*UPLOAD_ORDER, "row_no")

RECEIPTS = Table(
    "receipts",
    """id_nota string, id_cliente string, loja string, valor_total decimal(15,2), data_emissao timestamp_ntz,
    n_versions bigint, modified_at timestamp_ntz, upload_id bigint, row_no bigint""",
    key=("id_nota",),
    bucket_by=("id_nota",),
)
LOADED_UPLOADS = Table("receipt_uploads", "upload_id bigint", key=("upload_id",))
REJECTS = replace(drop_files.REJECTS, name="quarantine_receipts")


def parse_receipts(blocks: DataFrame) -> DataFrame:
    """Return typed receipt records. Rejected rows have a ``reason`` and keep their raw ``record``."""
    records = drop_files.kept_records(blocks, "file_path", *UPLOAD_ORDER)
    raw_receipts = records.withColumns(
        {name: drop_files.cell(header) for name, header in SOURCE_COLUMNS.items()}
    )
    typed = cast_and_validate(raw_receipts).drop("columns", "fields")
    return typed.withColumn("record", when(col("reason").isNotNull(), col("record")))


def cast_and_validate(raw_receipts: DataFrame) -> DataFrame:
    """Parse the amount and timestamp strings, and add a rejection ``reason`` to invalid rows."""
    amount = parse_amount(col("valor_total"))
    issued_at = parse_timestamp(col("data_emissao"))
    reason = (
        when(col("id_nota").isNull(), "missing_id")
        .when(col("valor_total").isNotNull() & amount.isNull(), "bad_amount")
        .when(col("data_emissao").isNotNull() & issued_at.isNull(), "bad_time")
    )
    return raw_receipts.withColumns(
        {"valor_total": amount, "data_emissao": issued_at, "reason": reason}
    )


def load_receipts(warehouse: Warehouse, uploads: DataFrame) -> RunReport:
    """Load the latest upload per path unless already loaded, upserting the latest version of each receipt.

    ``n_versions`` counts a receipt's valid records across all uploads loaded so far. Unreadable files and
    records are quarantined, and unreadable files are retried on the next run.
    """
    with warehouse.transaction() as transaction:
        files = drop_files.listing(uploads).filter(col("categoria") == CATEGORY)
        pending_files = files.join(
            transaction.read(LOADED_UPLOADS), "upload_id", "left_anti"
        )
        blocks = materialize_blocks(drop_files.read_files(pending_files, uploads))
        with cached(parse_receipts(blocks)) as receipts:
            valid = receipts.filter(col("reason").isNull()).withColumn(
                "n_versions", lit(1)
            )
            existing = transaction.matching(RECEIPTS, valid, RECEIPTS.key)
            versions = existing.unionByName(
                valid.select(existing.columns)
            ).withColumnRenamed("n_versions", "n")
            latest = last_per_key(
                versions, RECEIPTS.key, VERSION_ORDER, n_versions=F.sum("n")
            )
            rejects = union_all(
                [drop_files.rejects(blocks), receipts.filter(col("reason").isNotNull())]
            )
            upsert_metrics, quarantine_metrics, _ = run_concurrently(
                warehouse.spark,
                lambda: transaction.upsert(RECEIPTS, latest),
                lambda: transaction.append_new(REJECTS, rejects),
                lambda: transaction.append(
                    LOADED_UPLOADS,
                    blocks.filter(isnull("fault") & (col("block_no") == 0)),
                ),
            )
    return log_report(
        "receipts",
        RunReport({**upsert_metrics, "quarantined": quarantine_metrics["inserted"]}),
    )
