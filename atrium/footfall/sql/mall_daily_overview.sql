WITH visitors AS (
    SELECT ds_sigla, flow_date AS report_date, nr_entrada AS visitors FROM ${mall_daily_footfall}
), cars AS (
    SELECT ds_sigla, read_at::DATE AS report_date, count(DISTINCT read_id) AS cars
    FROM gate_reads WHERE direction = 'in' GROUP BY ALL
), sales AS (
    SELECT id_shopping AS ds_sigla, dt_movimento AS report_date, sum(vl_valor)::DECIMAL(25, 2) AS vl_venda
    FROM store_ledger WHERE entry_kind = 'venda' GROUP BY ALL
), rain AS (
    SELECT id_cidade, dt_previsao AS report_date, arg_max(nr_chuva_mm, dt_coleta_api) AS nr_chuva_mm
    FROM ${weather_load} WHERE target = 'history' GROUP BY ALL
)
SELECT ds_sigla, report_date, visitors, coalesce(cars, 0) AS cars, vl_venda,
       vl_venda::DOUBLE / nullif(visitors, 0) AS sales_per_visitor, nr_chuva_mm
FROM (SELECT * FROM visitors FULL JOIN cars USING (ds_sigla, report_date) FULL JOIN sales USING (ds_sigla, report_date))
JOIN malls USING (ds_sigla)
LEFT JOIN rain USING (id_cidade, report_date)
WHERE report_date IS NOT NULL
