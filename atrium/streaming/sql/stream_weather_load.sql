SELECT target, id_cidade, dt_coleta_api, day_no, dt_previsao, nr_temperatura_atual, nr_temp_maxima, nr_temp_minima,
       nr_chuva_mm, ds_condicao_tempo
FROM ${weather_load}
