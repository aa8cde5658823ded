SELECT model_code, brand_code, model_label, entry_no::INT AS entry_no, entry.*
FROM (SELECT *, unnest(model_years) AS entry, generate_subscripts(model_years, 1) AS entry_no FROM price_catalog)
