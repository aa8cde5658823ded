SELECT lookup_id, ds_placa, fetched_at,
       CASE WHEN http_status = 200 AND encontrado THEN 'S'
            WHEN http_status IN (200, 400, 403, 404) OR http_status >= 500 THEN 'I' ELSE 'E' END AS outcome,
       CASE WHEN http_status = 200 AND encontrado IS NULL THEN 'EMPTY_DATA'
            WHEN http_status = 200 AND NOT encontrado THEN 'NOT_FOUND_IN_DATABASE'
            WHEN http_status = 400 THEN '400_INVALID_DATA'
            WHEN http_status = 403 THEN '403_FORBIDDEN'
            WHEN http_status = 404 THEN '404_NOT_FOUND'
            WHEN http_status >= 500 THEN http_status || '_SERVER_ERROR' END AS reason,
       marca AS ds_marca, modelo AS ds_modelo,
       CASE WHEN made BETWEEN 1900 AND 2100 THEN made END AS nr_ano_fabricacao,
       CASE WHEN modelled BETWEEN 1900 AND 2100 THEN modelled END AS nr_ano_modelo,
       upper(nullif(cor, '')) AS ds_cor
FROM (
    SELECT *, try_cast(regexp_extract(ano_fabricacao, '^ *(\d+)(\.\d+)? *$', 1) AS INT) AS made,
           try_cast(regexp_extract(ano_modelo, '^ *(\d+)(\.\d+)? *$', 1) AS INT) AS modelled
    FROM plate_lookups
)
