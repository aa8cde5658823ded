WITH history AS (SELECT * FROM ${weather_load} WHERE target = 'history')
SELECT id_camera, dt_fluxo, ds_sigla, nr_entrada, dt_coleta_api, nr_temperatura_atual, nr_chuva_mm, ds_condicao_tempo
FROM ${mall_flow}
LEFT JOIN malls USING (ds_sigla)
LEFT JOIN history ON history.id_cidade = malls.id_cidade AND dt_coleta_api BETWEEN dt_fluxo - INTERVAL 24 HOUR
    AND dt_fluxo
QUALIFY row_number() OVER (PARTITION BY id_camera, dt_fluxo ORDER BY dt_coleta_api DESC) = 1
