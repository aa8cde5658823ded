WITH used AS (
    SELECT id_cidade, run_at, CASE WHEN json_valid(body_json) THEN body_json END -> 'results' AS results
    FROM api_responses
    WHERE response_id IN (
        SELECT max(response_id) FROM ${weather_validation} WHERE verdict = 'ok' GROUP BY id_cidade, run_at
    )
)
SELECT id_cidade, run_at AS dt_coleta_api, day_no::INT AS day_no,
       results ->> 'latitude' AS nr_latitude, results ->> 'longitude' AS nr_longitude,
       (results ->> 'temp')::DOUBLE AS nr_temperatura_atual, (results ->> 'humidity')::INT AS nr_umidade_atual,
       strptime(part ->> 'full_date', '%d/%m/%Y')::DATE AS dt_previsao, part ->> 'date' AS ds_data_formatada,
       part ->> 'full_date' AS ds_data_completa, part ->> 'weekday' AS ds_dia_semana,
       (part ->> 'max')::INT AS nr_temp_maxima, (part ->> 'min')::INT AS nr_temp_minima,
       (part ->> 'humidity')::INT AS nr_umidade, (part ->> 'cloudiness')::INT AS nr_nebulosidade,
       (part ->> 'rain')::DOUBLE AS nr_chuva_mm, (part ->> 'rain_probability')::INT AS nr_prob_chuva,
       part ->> 'wind_speedy' AS ds_vento_velocidade, part ->> 'sunrise' AS ds_horario_nascer_sol,
       part ->> 'sunset' AS ds_horario_por_sol, part ->> 'moon_phase' AS ds_fase_lua,
       part ->> 'description' AS ds_descricao_tempo, part ->> 'condition' AS ds_condicao_tempo
FROM (
    SELECT *, unnest(results -> '$.forecast[*]') AS part, generate_subscripts(results -> '$.forecast[*]', 1) AS day_no
    FROM used
)
