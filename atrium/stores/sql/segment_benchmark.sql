SELECT shopping, contrato, id_luc, segmento, venda_m2,
       faturamento_total::DOUBLE / media_venda::DOUBLE AS occupancy_cost,
       rank() OVER (PARTITION BY shopping, segmento ORDER BY venda_m2 DESC) AS sales_rank,
       median((venda_m2 * 100)::DOUBLE) OVER (PARTITION BY segmento) / 100 AS segment_median
FROM ${occupied_stores}
WHERE abl > 0 AND media_venda > 0
