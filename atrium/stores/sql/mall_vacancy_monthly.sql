WITH unit_months AS (
    SELECT id_shopping, id_luc, coalesce(qt_metragem, 0) AS area,
           strftime(unnest(generate_series(DATE '2024-11-01', DATE '2025-10-01', INTERVAL 1 MONTH)), '%Y%m')
               AS dt_competencia
    FROM ${active_units}
)
SELECT id_shopping, dt_competencia, count(*) AS n_units, count(*) - count(held) AS vacant_units,
       sum(area)::DECIMAL(25, 2) AS total_area,
       coalesce(sum(area) FILTER (held IS NULL), 0)::DECIMAL(25, 2) AS vacant_area,
       coalesce(vacant_area::DOUBLE / nullif(total_area, 0)::DOUBLE, 0) AS vacancy_rate
FROM unit_months
LEFT JOIN (SELECT DISTINCT id_shopping, id_luc, dt_competencia, true AS held FROM store_occupancy)
    USING (id_shopping, id_luc, dt_competencia)
GROUP BY id_shopping, dt_competencia
