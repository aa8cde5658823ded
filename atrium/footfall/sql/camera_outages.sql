SELECT id_camera, lag(reported) OVER (PARTITION BY id_camera ORDER BY reported) + 1 AS first_day,
       reported - 1 AS last_day, (last_day - first_day + 1)::INT AS n_days
FROM (SELECT DISTINCT id_camera, dt_fluxo::DATE AS reported FROM ${people_flow_upsert})
QUALIFY n_days > 0
