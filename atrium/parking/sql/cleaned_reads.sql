SELECT *, regexp_full_match(ds_placa, '[A-Z]{3}[0-9][A-Z0-9][0-9]{2}') AS is_valid
FROM (
    SELECT DISTINCT *, upper(trim(translate(placa, '- ', ''), chr(9) || chr(10) || chr(13))) AS ds_placa
    FROM gate_reads
)
