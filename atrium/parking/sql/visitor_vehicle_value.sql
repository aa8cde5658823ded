WITH cars AS (
    SELECT ds_sigla, visit_date, cd_marca, (vl_numerico * 100)::BIGINT AS cents,
           count(cd_marca) OVER (PARTITION BY ds_sigla, visit_date, cd_marca) AS n_of_brand
    FROM (SELECT DISTINCT ds_sigla, visit_date, ds_placa FROM ${car_entries})
    LEFT JOIN (SELECT * FROM ${vehicle_fact_refresh} WHERE vl_numerico > 0) USING (ds_placa)
)
SELECT ds_sigla, visit_date, count(*) AS n_cars, count(cents) AS n_priced,
       (((2 * sum(cents) + n_priced) // (2 * nullif(n_priced, 0)))::BIGINT * 0.01)::DECIMAL(15, 2) AS mean_value,
       median(cents) / 100 AS median_value, first(cd_marca ORDER BY n_of_brand DESC, cd_marca) AS top_brand
FROM cars
GROUP BY ds_sigla, visit_date
