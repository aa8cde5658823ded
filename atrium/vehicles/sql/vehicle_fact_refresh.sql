SELECT ds_placa, p.ds_marca, p.ds_modelo, p.nr_ano_modelo, nr_ano_fabricacao, ds_cor,
       p.* EXCLUDE (ds_marca, ds_modelo, nr_ano_modelo, ds_status, ds_motivo_erro),
       dt_coleta_api, TIMESTAMP '2025-11-17 06:00:00' AS dt_insercao
FROM ${vehicle_details_clean} d
JOIN ${vehicle_price_cycle} p
  ON p.ds_marca = upper(trim(d.ds_marca, ' ')) AND p.ds_modelo = upper(trim(d.ds_modelo, ' '))
 AND p.nr_ano_modelo = d.nr_ano_modelo
WHERE ds_status = 'S'
