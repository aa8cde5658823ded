WITH priced AS (
    SELECT ds_placa, cd_modelo, vl_numerico,
           greatest(dt_coleta_api, min(dt_coleta_api) FILTER (nr_ano_fabricacao IS NOT NULL)
                                   OVER (PARTITION BY ds_marca, ds_modelo, nr_ano_modelo)) AS complete_at
    FROM ${vehicle_fact_refresh}
)
SELECT ds_placa, cd_modelo, vl_numerico,
       CASE WHEN complete_at < TIMESTAMP '2025-11-01' THEN TIMESTAMP '2025-11-01'
            WHEN complete_at < TIMESTAMP '2025-11-10' THEN TIMESTAMP '2025-11-10'
            ELSE TIMESTAMP '2025-11-17 06:00:00' END AS dt_insercao
FROM priced
