SELECT DISTINCT model_label,
       coalesce(array_to_string([
           CASE WHEN NOT regexp_matches(model_label[i], '\pL') THEN model_label[i]
                WHEN i > 1 AND regexp_matches(model_label[i - 1], '\pL') THEN lower(model_label[i])
                ELSE upper(model_label[i]) END
           FOR i IN generate_series(1, length(model_label))
       ], ''), '') AS title
FROM price_catalog
