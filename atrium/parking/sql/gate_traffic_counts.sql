SELECT grain, ds_sigla, gate_code, date_trunc(grain, read_at) AS period_start,
       count(*) FILTER (direction = 'in') AS nr_entrada, count(*) FILTER (direction = 'out') AS nr_saida,
       count(*) FILTER (direction IS NULL OR direction NOT IN ('in', 'out')) AS nr_outros
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ${cleaned_reads})
WHERE read_at IS NOT NULL
GROUP BY ALL
