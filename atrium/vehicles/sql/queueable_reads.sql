SELECT *, upper(trim(replace(placa, '-', ''), ' ')) AS ds_placa
FROM gate_reads
WHERE length(ds_placa) BETWEEN 7 AND 10
