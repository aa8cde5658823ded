WITH days AS MATERIALIZED (
    SELECT *, (dt_previsao - dt_coleta_api::DATE)::INT AS lead_days FROM ${weather_days}
), actuals AS (
    SELECT * FROM days WHERE lead_days = 0
    QUALIFY row_number() OVER (PARTITION BY id_cidade, dt_previsao ORDER BY dt_coleta_api DESC, day_no) = 1
)
SELECT id_cidade, f.lead_days, count(*) AS n_forecasts, avg(f.nr_temp_maxima - a.nr_temp_maxima) AS temp_bias,
       avg(abs(f.nr_temp_maxima - a.nr_temp_maxima)) AS temp_error,
       avg(abs(f.nr_chuva_mm - a.nr_chuva_mm)) AS rain_error
FROM days f JOIN actuals a USING (id_cidade, dt_previsao)
WHERE f.lead_days >= 1
GROUP BY ALL
