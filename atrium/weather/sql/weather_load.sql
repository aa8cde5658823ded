WITH days AS MATERIALIZED ${weather_days}
SELECT 'history' AS target, * FROM days WHERE day_no = 1
UNION ALL
SELECT 'forecast', * FROM days WHERE dt_coleta_api = (SELECT max(dt_coleta_api) FROM days)
