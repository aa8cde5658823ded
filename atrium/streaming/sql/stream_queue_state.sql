WITH answers AS (
    SELECT *,
           coalesce(ds_status, 'N') IN ('N', 'P', 'E') AND count(*) FILTER (outcome <> 'E') OVER (
               PARTITION BY ds_placa ORDER BY fetched_at, lookup_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) = 0 AS is_heeded
    FROM ${typed_lookups} LEFT JOIN plate_queue USING (ds_placa)
)
SELECT ds_placa,
       coalesce(last(outcome ORDER BY fetched_at, lookup_id) FILTER (is_heeded), min(ds_status)) AS ds_status,
       coalesce(min(reason) FILTER (is_heeded), min(ds_motivo_erro)) AS ds_motivo_erro,
       (coalesce(min(nr_tentativas), 0) + count(*) FILTER (is_heeded))::INT AS nr_tentativas,
       coalesce(max(fetched_at) FILTER (is_heeded), min(dt_coleta)) AS dt_coleta,
       count(*) FILTER (NOT is_heeded) AS ignored_answers
FROM answers
GROUP BY ds_placa
