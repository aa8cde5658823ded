WITH cars AS (
    SELECT *, count(*) OVER (PARTITION BY ds_sigla) AS n_cars
    FROM (SELECT DISTINCT ds_sigla, ds_placa FROM ${cleaned_reads} WHERE is_valid)
)
SELECT a.ds_sigla AS mall_a, b.ds_sigla AS mall_b, a.n_cars AS cars_a, b.n_cars AS cars_b, count(*) AS cars_shared,
       count(*) / (a.n_cars + b.n_cars - count(*)) AS overlap
FROM cars a JOIN cars b ON a.ds_placa = b.ds_placa AND a.ds_sigla < b.ds_sigla
GROUP BY 1, 2, 3, 4
