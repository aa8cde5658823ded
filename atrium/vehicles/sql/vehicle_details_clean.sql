SELECT ds_placa, ds_marca, ds_modelo, nr_ano_fabricacao, nr_ano_modelo, ds_cor, fetched_at AS dt_coleta_api
FROM ${typed_lookups}
WHERE outcome = 'S'
QUALIFY row_number() OVER (PARTITION BY ds_placa ORDER BY fetched_at DESC, lookup_id DESC) = 1
