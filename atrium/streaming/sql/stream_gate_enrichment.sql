SELECT entries.*, ds_marca, ds_modelo, nr_ano_modelo, vl_numerico
FROM (
    SELECT read_id, ds_sigla, read_at, CASE WHEN is_valid THEN ds_placa END AS ds_placa
    FROM ${cleaned_reads}
    WHERE direction = 'in'
) entries
LEFT JOIN ${vehicle_fact_refresh} USING (ds_placa)
