WITH keyed AS (
    SELECT 'gate_reads' AS table_name, [read_id::VARCHAR] AS parts FROM gate_reads
    UNION ALL SELECT 'plate_queue', [ds_placa] FROM plate_queue
    UNION ALL SELECT 'plate_lookups', [ds_placa, fetched_at::VARCHAR] FROM plate_lookups
    UNION ALL SELECT 'flow_pages', [id_camera, run_at::VARCHAR, skip_n::VARCHAR] FROM flow_pages
    UNION ALL SELECT 'landed_files', [file_path] FROM landed_files
    UNION ALL SELECT 'store_units', [id_shopping, id_luc] FROM store_units
    UNION ALL SELECT 'store_occupancy', [id_shopping, id_contrato, id_luc, dt_competencia] FROM store_occupancy
), counted AS (
    SELECT table_name, list_count(parts) = len(parts) AS is_whole, count(*) AS n FROM keyed GROUP BY table_name, parts
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole) AS n_keys, count(*) FILTER (is_whole AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (is_whole), 0) AS max_rows_per_key, null_key_rows + repeated_keys = 0 AS passed
FROM (
    SELECT unnest(['gate_reads', 'plate_queue', 'plate_lookups', 'flow_pages', 'landed_files', 'store_units',
                   'store_occupancy']) AS table_name
)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
