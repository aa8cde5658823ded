WITH plates AS ${queueable_reads}, totals AS (
    SELECT count(DISTINCT ds_placa) AS seen,
           count(DISTINCT ds_placa) FILTER (ds_placa NOT IN (SELECT ds_placa FROM plate_queue)) AS unseen,
           (2000 * unseen + seen) // (2 * nullif(seen, 0)) AS per_mille
    FROM plates
)
SELECT 'unique_plates' AS metric, seen::VARCHAR AS metric_value FROM totals
UNION ALL SELECT 'inserted', unseen::VARCHAR FROM totals
UNION ALL SELECT 'existing', count(*)::VARCHAR FROM plate_queue
UNION ALL SELECT 'new_rate', coalesce((per_mille // 10) || '.' || (per_mille % 10), '0') || '%' FROM totals
UNION ALL
SELECT 'source:' || source_db, count(DISTINCT ds_placa)::VARCHAR
FROM (SELECT DISTINCT source_db FROM gate_reads) LEFT JOIN plates USING (source_db)
GROUP BY source_db
