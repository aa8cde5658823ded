SELECT ds_placa, 'N' AS ds_status, read_id, source_db, received_at AS dt_insercao
FROM ${queueable_reads}
WHERE ds_placa NOT IN (SELECT ds_placa FROM plate_queue)
QUALIFY row_number() OVER (PARTITION BY ds_placa ORDER BY received_at, read_id) = 1
