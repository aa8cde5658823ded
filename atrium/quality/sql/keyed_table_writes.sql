WITH reads AS (
    SELECT count(*) AS n, min(received_at) < TIMESTAMP '2025-11-01' AS is_early FROM gate_reads GROUP BY read_id
), leases AS (
    SELECT count(*) AS n, dt_competencia IS NOT NULL AS is_whole
    FROM store_occupancy
    GROUP BY id_shopping, id_contrato, id_luc, dt_competencia
), r AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys, count(*) FILTER (is_early) AS early,
           count(*) FILTER (n > 1) AS repeated
    FROM reads
), l AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) FILTER (is_whole) AS n_keys,
           coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS with_null,
           count(*) FILTER (is_whole AND n > 1) AS repeated
    FROM leases
), writes (write_no, rows_offered, null_key_rows, repeated_keys, stored_keys, is_refused, rows_after) AS (
    SELECT 1, early, 0, 0, 0, false, early FROM r
    UNION ALL SELECT 2, n_keys, 0, 0, early, early > 0, if(early > 0, early, n_keys) FROM r
    UNION ALL SELECT 3, n_rows, 0, repeated, if(early > 0, early, n_keys), repeated > 0,
                     if(early > 0 AND repeated > 0, early, n_keys) FROM r
    UNION ALL SELECT 4, n_keys, 0, 0, if(early > 0 AND repeated > 0, early, n_keys), false, n_keys FROM r
    UNION ALL SELECT 5, n_keys, 0, 0, 0, false, n_keys FROM l
    UNION ALL SELECT 6, n_rows, with_null, repeated, n_keys, with_null + repeated > 0, n_keys FROM l
)
SELECT write_no, rows_offered, null_key_rows, repeated_keys, stored_keys,
       if(is_refused, 'refused', 'published') AS status, rows_after
FROM writes
