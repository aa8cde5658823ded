SELECT ds_marca, (SELECT min(brand_code) FROM price_catalog WHERE list_contains(brand_names, ds_marca)) AS brand_code,
       ds_marca IN (SELECT unnest(list_distinct(brand_names)) FROM price_catalog) AS is_mapped, n_plates
FROM (SELECT upper(trim(ds_marca, ' ')) AS ds_marca, count(*) AS n_plates FROM ${vehicle_details_clean} GROUP BY 1)
WHERE ds_marca <> ''
