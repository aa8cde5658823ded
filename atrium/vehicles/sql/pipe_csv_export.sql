SELECT lookup_id, nullif(trim(ds_placa, ' '), '') AS ds_placa, nullif(trim(marca, ' '), '') AS marca,
       nullif(trim(modelo, ' '), '') AS modelo, nullif(trim(cor, ' '), '') AS cor
FROM plate_lookups
