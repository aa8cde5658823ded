SELECT id_shopping AS shopping, id_contrato AS contrato, ds_nome_fantasia AS lojista,
       dt_fim_formal::VARCHAR AS vencimento, count(*)::DOUBLE AS lancamentos, sum(vl_valor)::DOUBLE AS venda_total
FROM store_ledger JOIN store_contracts USING (id_shopping, id_contrato)
WHERE id_shopping IN (SELECT ds_sigla FROM malls) AND entry_kind = 'venda'
  AND dt_movimento BETWEEN '2024-11-01' AND '2025-10-31'
GROUP BY ALL
