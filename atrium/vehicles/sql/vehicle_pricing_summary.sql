SELECT ds_status, ds_motivo_erro, count(DISTINCT (p.ds_marca, p.ds_modelo, p.nr_ano_modelo)) AS n_vehicles,
       count(*) AS n_plates,
       count(DISTINCT (p.ds_marca, p.ds_modelo, p.nr_ano_modelo)) FILTER (fl_busca_alternativa) AS n_alternatives
FROM ${vehicle_details_clean} d
JOIN ${vehicle_price_cycle} p
  ON p.ds_marca = upper(trim(d.ds_marca, ' ')) AND p.ds_modelo = upper(trim(d.ds_modelo, ' '))
 AND p.nr_ano_modelo = d.nr_ano_modelo
WHERE nr_ano_fabricacao IS NOT NULL
GROUP BY ALL
