WITH last_leases AS (
    SELECT id_shopping, id_luc, id_contrato, dt_competencia
    FROM store_occupancy
    QUALIFY dt_competencia < '202510' AND dt_competencia = max(dt_competencia)
        FILTER (ds_tipo_luc <> 'QUIOSQUE' AND ds_subtipo_luc <> 'MALL') OVER (PARTITION BY id_shopping, id_luc)
), offers AS (
    SELECT DISTINCT id_shopping, luc, u.qt_metragem, vitrine, ds_subtipo_luc, ds_nivel, id_contrato, dt_competencia,
           ds_nome_fantasia, band_no, amm_m2, cdu_m2
    FROM last_leases
    JOIN ${active_units} u USING (id_shopping, id_luc)
    JOIN store_contracts USING (id_shopping, id_contrato)
    JOIN ${unit_price_bands} USING (id_shopping, id_luc)
)
SELECT id_shopping AS shopping, luc, ds_subtipo_luc AS segmento, id_contrato AS contrato,
       dt_competencia[5:6] || '/' || dt_competencia[:4] AS competencia,
       amm_m2::DECIMAL(25, 2) AS amm_m2, cdu_m2::DECIMAL(25, 2) AS cdu_m2,
       sum(qt_metragem)::DECIMAL(25, 2) AS abl, sum(vitrine)::DECIMAL(25, 2) AS vitrine, ds_nome_fantasia AS lojista
FROM offers
GROUP BY ALL
