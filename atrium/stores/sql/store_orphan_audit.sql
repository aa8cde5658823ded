WITH facts AS (
    SELECT 'store_occupancy' AS fact_table, id_shopping, id_contrato, id_luc FROM store_occupancy
    UNION ALL SELECT 'store_ledger', id_shopping, id_contrato, id_luc FROM store_ledger
)
SELECT fact_table, id_shopping, id_shopping IN (SELECT ds_sigla FROM malls) AS mall_listed, count(*) AS n_rows,
       count(*) - count(u.id_luc) AS unknown_unit, count(*) - count(c.id_contrato) AS unknown_contract,
       count(*) - count(u.id_luc || c.id_contrato) AS orphan_rows
FROM facts
LEFT JOIN store_units u USING (id_shopping, id_luc)
LEFT JOIN store_contracts c USING (id_shopping, id_contrato)
GROUP BY fact_table, id_shopping
