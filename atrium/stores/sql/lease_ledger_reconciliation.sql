WITH leases AS (
    SELECT id_shopping, id_contrato, id_luc, dt_competencia, count(*) FILTER (id_tipo = 'P') AS n_main
    FROM store_occupancy
    GROUP BY ALL
), entries AS (
    SELECT id_shopping, id_contrato, id_luc, dt_competencia, list(DISTINCT entry_kind) AS kinds,
           (sum(vl_valor) FILTER (entry_kind = 'venda'))::DECIMAL(25, 2) AS vl_venda,
           (sum(vl_valor) FILTER (entry_kind = 'faturamento'))::DECIMAL(25, 2) AS vl_faturado
    FROM store_ledger
    WHERE entry_kind IN ('venda', 'faturamento') AND id_contrato IS NOT NULL AND id_luc IS NOT NULL
    GROUP BY ALL
)
SELECT id_shopping, id_contrato, id_luc, dt_competencia, vl_venda, vl_faturado,
       CASE WHEN n_main IS NULL THEN 'no_lease'
            WHEN n_main = 0 THEN 'secondary'
            WHEN list_contains(kinds, 'faturamento') IS NOT TRUE THEN 'not_billed'
            WHEN NOT list_contains(kinds, 'venda') THEN 'no_sales'
            ELSE 'ok' END AS finding
FROM leases FULL JOIN entries USING (id_shopping, id_contrato, id_luc, dt_competencia)
WHERE dt_competencia BETWEEN '202411' AND '202510'
