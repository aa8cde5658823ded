WITH RECURSIVE answers AS (
    SELECT *, row_number() OVER (PARTITION BY ds_placa ORDER BY fetched_at, lookup_id) AS nth FROM ${typed_lookups}
), states AS (
    SELECT ds_placa, ds_status, ds_motivo_erro, nr_tentativas, 0 AS n_rounds, NULL::BIGINT AS lookup_id, asked, is_valid
    FROM ${asked_queue}
    UNION ALL
    SELECT s.ds_placa, CASE WHEN is_valid THEN coalesce(outcome, 'E') ELSE 'I' END,
           CASE WHEN NOT is_valid THEN 'INVALID_PLATE_FORMAT' WHEN outcome = 'I' THEN reason ELSE ds_motivo_erro END,
           nr_tentativas + 1, n_rounds + 1, CASE WHEN is_valid AND outcome <> 'E' THEN a.lookup_id END, asked, is_valid
    FROM states s LEFT JOIN answers a ON a.ds_placa = asked AND nth = n_rounds + 1
    WHERE ds_status IN ('P', 'E', 'N') AND n_rounds < 5
)
SELECT * EXCLUDE (asked, is_valid) FROM states QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY ds_placa)
