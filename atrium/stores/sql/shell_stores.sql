SELECT id_shopping AS shopping, luc, ds_subtipo_luc AS segmento,
       amm_m2::DECIMAL(25, 2) AS amm_m2, cdu_m2::DECIMAL(25, 2) AS cdu_m2,
       sum(u.qt_metragem)::DECIMAL(25, 2) AS abl, sum(vitrine)::DECIMAL(25, 2) AS vitrine
FROM ${active_units} u
ANTI JOIN store_occupancy USING (id_shopping, id_luc)
JOIN ${unit_price_bands} USING (id_shopping, id_luc)
GROUP BY ALL
