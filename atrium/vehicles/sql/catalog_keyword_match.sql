SELECT ds_marca, ds_modelo, brand_code, min(tier) AS tier, count(model_code) AS n_candidates,
       last(model_code ORDER BY model_pos, model_code) AS model_code,
       last(model_label ORDER BY model_pos, model_code) AS model_label
FROM (SELECT DISTINCT ds_marca, ds_modelo FROM ${distinct_vehicles})
JOIN ${brand_code_lookup} USING (ds_marca)
LEFT JOIN ${catalog_candidates} USING (ds_marca, ds_modelo)
GROUP BY ds_marca, ds_modelo, brand_code
