SELECT ds_marca, count(*) AS total_registros, count(DISTINCT ds_placa) AS placas_unicas,
       count(DISTINCT ds_marca) AS marcas, count(DISTINCT ds_modelo) AS modelos,
       count(*) FILTER (fl_busca_alternativa) AS alternativas
FROM ${vehicle_fact_refresh}
GROUP BY ROLLUP (ds_marca)
