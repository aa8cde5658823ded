SELECT ds_sigla, gate_code, date_trunc('hour', read_at) AS hour_start,
       count(*) FILTER (direction = 'in') AS nr_entrada, count(*) FILTER (direction = 'out') AS nr_saida,
       count(*) FILTER (direction IS NULL OR direction NOT IN ('in', 'out')) AS nr_outros
FROM ${cleaned_reads}
WHERE received_at <= read_at + INTERVAL 72 HOUR
GROUP BY ALL
