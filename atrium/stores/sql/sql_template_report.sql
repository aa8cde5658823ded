SELECT id_shopping, entry_kind, dt_competencia, count(*) AS n_entries, count(DISTINCT id_contrato) AS n_contracts,
       sum(vl_valor)::DECIMAL(25, 2) AS vl_total
FROM store_ledger
WHERE id_shopping IN (SELECT ds_sigla FROM malls) AND dt_movimento BETWEEN '2024-11-01' AND '2025-10-31'
GROUP BY ALL
