SELECT job, input_at, outcome, count(*) AS n_inputs
FROM (
    SELECT 'stream_weather_load', run_at, verdict FROM ${weather_validation}
    UNION ALL
    SELECT 'stream_flow_upsert', run_at, coalesce(reason, 'ok') FROM ${flow_items}
    UNION ALL
    SELECT 'stream_gate_hourly_counts', received_at::DATE::TIMESTAMP,
           CASE WHEN read_at IS NULL THEN 'no_time' WHEN received_at > read_at + INTERVAL 72 HOUR THEN 'late'
                ELSE 'ok' END
    FROM ${cleaned_reads}
) inputs (job, input_at, outcome)
GROUP BY ALL
