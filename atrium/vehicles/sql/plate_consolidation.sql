SELECT * FROM plate_queue
UNION ALL
SELECT DISTINCT ds_placa, 'N', NULL, 0, NULL, TIMESTAMP '2025-11-17 01:00:00'
FROM ${queueable_reads}
WHERE ds_placa NOT IN (SELECT ds_placa FROM plate_queue)
