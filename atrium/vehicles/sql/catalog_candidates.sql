WITH names AS (
    SELECT DISTINCT ds_marca, ds_modelo, regexp_extract_all(ds_modelo, '[^ \t\n\v\f\r]+') AS words
    FROM ${distinct_vehicles}
)
SELECT ds_marca, ds_modelo, model_code, model_label, model_pos,
       CASE WHEN list_bool_and([contains(upper(model_label), word) FOR word IN words]) THEN 1 ELSE 2 END AS tier
FROM names JOIN ${brand_code_lookup} USING (ds_marca) JOIN price_catalog USING (brand_code)
WHERE contains(upper(model_label), words[1])
QUALIFY tier = min(tier) OVER (PARTITION BY ds_marca, ds_modelo)
