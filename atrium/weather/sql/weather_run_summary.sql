SELECT run_at, count(*) AS n_documents, count(*) FILTER (verdict <> 'ok') AS n_rejected,
       count(DISTINCT id_cidade) AS cities_asked, count(DISTINCT id_cidade) FILTER (verdict = 'ok') AS cities_loaded,
       CASE WHEN cities_loaded > 0 THEN 'success' ELSE 'failed' END AS status
FROM ${weather_validation}
GROUP BY run_at
