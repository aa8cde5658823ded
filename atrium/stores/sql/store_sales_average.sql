-- Averages are rounded in whole cents, as (2 * sum + sign * n) // (2 * n), to keep floats out.
SELECT id_shopping, id_contrato, id_luc, count(DISTINCT dt_competencia) AS qtd_competencias,
       sum(vl_valor)::DECIMAL(25, 2) AS venda_total,
       ((2 * sum(cents) + sign(sum(cents)) * qtd_competencias) // nullif(2 * qtd_competencias, 0) * 0.01)::DECIMAL(25,
       2)
           AS media_venda
FROM ${span_entries}
WHERE entry_kind = 'venda'
GROUP BY id_shopping, id_contrato, id_luc
