WITH seen AS (
    SELECT *, TIMESTAMP '2025-11-01 00:00:00' AS run_at FROM ${typed_lookups} WHERE fetched_at < run_at
    UNION ALL
    SELECT *, TIMESTAMP '2025-11-17 03:00:00' FROM ${typed_lookups}
), details AS (
    SELECT upper(trim(ds_marca, ' ')) AS ds_marca, upper(trim(ds_modelo, ' ')) AS ds_modelo,
           nr_ano_fabricacao, nr_ano_modelo, run_at
    FROM seen
    WHERE outcome = 'S'
    QUALIFY row_number() OVER (PARTITION BY run_at, ds_placa ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT ds_marca, ds_modelo, nr_ano_fabricacao, nr_ano_modelo, 'N' AS ds_status, NULL::VARCHAR AS ds_motivo_erro,
       min(run_at) AS dt_insercao
FROM details
WHERE ds_marca <> '' AND ds_modelo <> '' AND nr_ano_fabricacao IS NOT NULL AND nr_ano_modelo IS NOT NULL
GROUP BY ALL
