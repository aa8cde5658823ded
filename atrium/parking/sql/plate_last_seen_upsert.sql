WITH loaded AS (
    SELECT ds_placa, read_id, ds_sigla, read_at, date_trunc('week', read_at)::DATE AS week_start,
           1 + (received_at >= TIMESTAMP '2025-11-01')::INT + (received_at >= TIMESTAMP '2025-11-10')::INT AS load_no
    FROM ${cleaned_reads}
    WHERE is_valid AND read_at IS NOT NULL
), kept AS (
    SELECT * FROM loaded JOIN (VALUES (1), (2), (3)) loads (after_load) ON load_no <= after_load
    QUALIFY row_number() OVER (PARTITION BY ds_placa, after_load ORDER BY read_at DESC, read_id DESC) = 1
)
SELECT ds_placa, read_id, ds_sigla, read_at, week_start,
       (SELECT min(after_load) FROM kept WHERE ds_placa = final.ds_placa) AS first_load,
       (SELECT max(week_start) FROM kept WHERE ds_placa = final.ds_placa AND week_start < final.week_start)
           AS previous_week
FROM kept AS final
WHERE after_load = 3
