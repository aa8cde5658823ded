SELECT source_db, days_late, count(*) AS n_reads,
       sum(count(*)) OVER (PARTITION BY source_db ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY source_db)
           AS share_arrived
FROM (
    SELECT source_db, greatest(ceil((epoch_us(received_at) - epoch_us(read_at)) / 86400e6), 0)::INT AS days_late
    FROM ${cleaned_reads}
    WHERE read_at IS NOT NULL
)
GROUP BY source_db, days_late
