SELECT placa, ds_placa,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN ds_placa[5] <= '9' THEN 'old' ELSE 'new' END AS plate_format,
       CASE WHEN is_valid THEN ds_placa[:3] || '-' || ds_placa[4:] END AS display_plate,
       count(*) AS n_reads
FROM ${cleaned_reads}
WHERE placa IS NOT NULL
GROUP BY ALL
