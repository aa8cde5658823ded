SELECT *, (vl_valor * 100)::BIGINT AS cents
FROM store_ledger
WHERE id_contrato IS NOT NULL AND id_luc IS NOT NULL AND dt_movimento BETWEEN '2024-11-01' AND '2025-10-31'
