SELECT id_shopping, id_contrato, dt_competencia, sum(qt_metragem)::DECIMAL(25, 2) AS abl, count(*) AS n_rows,
       count(DISTINCT id_luc) AS n_units, count(DISTINCT id_luc) FILTER (id_tipo = 'P') AS n_main_units
FROM store_occupancy
WHERE dt_competencia IS NOT NULL
GROUP BY ALL
