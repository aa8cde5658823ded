SELECT id_unit, ds_shopping, min(mall_no) AS id_shopping, first(ds_sigla ORDER BY mall_no, ds_sigla) AS ds_sigla,
       count(DISTINCT ds_sigla) AS n_matches
FROM ${unit_mentions}
LEFT JOIN (SELECT mall_no, ds_sigla, unnest(name_keys) AS name_key FROM malls)
       ON name_key <> '' AND contains(lower(ds_shopping), name_key)
GROUP BY id_unit, ds_shopping
