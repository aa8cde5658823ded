WITH answers AS (
    SELECT * FROM ${typed_lookups}
    QUALIFY row_number() OVER (PARTITION BY ds_placa ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT q.ds_placa,
       CASE WHEN NOT is_pending THEN ds_status WHEN NOT is_valid THEN 'I'
           ELSE coalesce(a.outcome, 'E') END AS ds_status,
       CASE WHEN is_pending AND NOT is_valid THEN 'INVALID_PLATE_FORMAT'
            WHEN a.outcome = 'I' THEN a.reason ELSE ds_motivo_erro END AS ds_motivo_erro,
       nr_tentativas + is_pending::INT AS nr_tentativas,
       CASE WHEN is_pending THEN TIMESTAMP '2025-11-17 02:00:00' ELSE dt_coleta END AS dt_coleta,
       dt_insercao, d.ds_marca, d.ds_modelo, d.nr_ano_fabricacao, d.nr_ano_modelo, d.ds_cor,
       CASE WHEN d.outcome = 'S' THEN TIMESTAMP '2025-11-17 02:00:00' END AS dt_coleta_api
FROM ${asked_queue} q
LEFT JOIN answers a ON a.ds_placa = CASE WHEN is_pending AND is_valid THEN asked END
LEFT JOIN answers d ON d.lookup_id = a.lookup_id AND d.outcome = 'S'
