SELECT ds_placa, min(run_at) AS dt_insercao
FROM ${queueable_reads}
JOIN generate_series(TIMESTAMP '2025-11-14 01:00:00', TIMESTAMP '2025-11-17 01:00:00', INTERVAL 1 DAY) runs (run_at)
    ON received_at < run_at OR run_at = TIMESTAMP '2025-11-17 01:00:00'
ANTI JOIN plate_queue USING (ds_placa)
GROUP BY ds_placa
