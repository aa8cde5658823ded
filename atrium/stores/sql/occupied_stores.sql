WITH stores AS (
    SELECT *, (abl * 100)::HUGEINT AS area,
           -- Sales, then the six charges, each with the number of periods it still has to be divided by.
           [CASE WHEN area = 0 THEN 0
                 ELSE (200 * part[1] + sign(part[1]) * abs(area) * part[2]) // nullif(2 * area * part[2], 0) * 0.01
            END::DECIMAL(25, 2)
            FOR part IN [[(media_venda * 100)::HUGEINT, 1]] || [[total, n] FOR total IN sums]] AS per_area
    FROM (
        SELECT DISTINCT id_shopping, id_contrato, id_luc, dt_competencia, ds_subtipo_luc AS segmento
        FROM store_occupancy
        WHERE dt_competencia = '202510' AND id_tipo = 'P'
    )
    JOIN ${active_units} USING (id_shopping, id_luc)
    JOIN store_contracts USING (id_shopping, id_contrato)
    JOIN ${contract_area} USING (id_shopping, id_contrato, dt_competencia)
    JOIN ${store_billing_averages} USING (id_shopping, id_contrato, id_luc)
    JOIN ${charge_sums} USING (id_shopping, id_contrato, id_luc)
    LEFT JOIN ${store_sales_average} USING (id_shopping, id_contrato, id_luc)
)
SELECT id_shopping AS shopping, id_contrato AS contrato, id_luc, segmento, luc, abl, vitrine::DECIMAL(25, 2) AS vitrine,
       ds_nome_fantasia AS lojista, ds_atividade AS atividade, strftime(dt_fim_formal, '%d/%m/%Y') AS vencimento,
       '10/2025' AS competencia, media_venda, per_area[1] AS venda_m2, amm, per_area[2] AS amm_m2, aluguel_variavel,
       condominio, per_area[4] AS condominio_m2, fundo_promocao, per_area[5] AS fundo_promocao_m2, faturamento_total,
       co_percentual, ds_tipo_contrato AS tipo_contrato
FROM stores
