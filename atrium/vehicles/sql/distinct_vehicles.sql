SELECT DISTINCT upper(trim(ds_marca, ' ')) AS ds_marca, upper(trim(ds_modelo, ' ')) AS ds_modelo, nr_ano_modelo
FROM ${vehicle_details_clean}
WHERE trim(ds_marca, ' ') <> '' AND trim(ds_modelo, ' ') <> '' AND nr_ano_fabricacao + nr_ano_modelo IS NOT NULL
