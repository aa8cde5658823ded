"""User-defined SQL reports over the store tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame

from atrium.quality.names import require_identifier
from atrium.sources.sql import query_frames
from atrium.stores.estate import Estate

LEDGER_SUMMARY_REPORT = """
SELECT id_shopping, entry_kind, dt_competencia,
       count(*) AS n_entries,
       count(DISTINCT id_contrato) AS n_contracts,
       CAST(sum(vl_valor) AS DECIMAL(25, 2)) AS vl_total
FROM IDENTIFIER(:table)
WHERE array_contains(:malls, id_shopping) AND dt_movimento BETWEEN :first_date AND :last_date
GROUP BY id_shopping, entry_kind, dt_competencia
"""

TENANT_SALES_REPORT = """
WITH sales AS (
    SELECT id_shopping, id_contrato, count(*) AS lancamentos, sum(vl_valor) AS venda_total
    FROM store_ledger
    WHERE entry_kind = 'venda' AND dt_movimento BETWEEN :first_date AND :last_date
    GROUP BY id_shopping, id_contrato
)
SELECT id_shopping AS shopping, id_contrato AS contrato, ds_nome_fantasia AS lojista,
       dt_fim_formal AS vencimento, lancamentos, venda_total
FROM sales JOIN store_contracts USING (id_shopping, id_contrato)
"""


def run_report(
    store_tables: Estate,
    sql: str,
    mall_codes: Collection[str] | None = None,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL query over the store tables for the given malls (default: all).

    The tables are available by name, pre-filtered to those malls, and the mall codes are bound to
    ``:malls``. ``tables`` maps parameter names to table names for use in ``IDENTIFIER(:name)``.
    """
    table_params = {
        param: require_identifier(table_name)
        for param, table_name in (tables or {}).items()
    }
    codes = store_tables.listed_codes(mall_codes)
    query_params = {**(parameters or {}), **table_params, "malls": codes}
    return query_frames(
        store_tables.malls.sparkSession,
        sql,
        store_tables.only(codes).by_name(),
        query_params,
    )
