SELECT ds_sigla, dt_fluxo::DATE AS flow_date, sum(nr_entrada)::BIGINT AS nr_entrada, sum(nr_saida)::BIGINT AS nr_saida,
       count(DISTINCT id_camera) AS n_cameras, first(hour(dt_fluxo) ORDER BY in_hour DESC, dt_fluxo)::INT AS peak_hour
FROM (SELECT *, sum(nr_entrada) OVER (PARTITION BY ds_sigla, date_trunc('hour', dt_fluxo)) AS in_hour FROM ${mall_flow})
GROUP BY 1, 2
