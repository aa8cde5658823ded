WITH queue AS (
    SELECT *, ds_status IN ('P', 'E', 'N') AS is_pending,
           upper(trim(translate(ds_placa, '- ', ''), chr(9) || chr(10) || chr(13))) AS asked,
           regexp_full_match(asked, '[A-Z]{3}[0-9][A-Z0-9][0-9]{2}') AS is_valid
    FROM ${plate_consolidation}
), answers AS (
    SELECT * FROM ${typed_lookups}
    QUALIFY row_number() OVER (PARTITION BY ds_placa ORDER BY fetched_at DESC, lookup_id DESC) = 1
), plates AS (
    SELECT q.ds_placa, upper(trim(ds_marca, ' ')) AS ds_marca, upper(trim(ds_modelo, ' ')) AS ds_modelo,
           nr_ano_fabricacao, CASE WHEN outcome = 'S' THEN nr_ano_modelo END AS nr_ano_modelo,
           CASE WHEN NOT is_pending THEN ds_status WHEN NOT is_valid THEN 'I'
               ELSE coalesce(outcome, 'E') END AS plate_status
    FROM queue q LEFT JOIN answers a ON a.ds_placa = CASE WHEN is_pending AND is_valid THEN asked END
), prices AS (
    -- The pricing statement sees only the answers that the chain has used.
    WITH plate_lookups AS (
        SELECT * FROM main.plate_lookups
        WHERE lookup_id IN (SELECT lookup_id FROM answers JOIN queue ON answers.ds_placa = asked AND is_pending
            AND is_valid)
    )
    SELECT * FROM ${vehicle_price_cycle}
)
SELECT ds_placa, ds_placa NOT IN (SELECT ds_placa FROM plate_queue) AS is_new, plate_status,
       ds_status AS vehicle_status, cd_modelo, vl_numerico
FROM plates LEFT JOIN prices USING (ds_marca, ds_modelo, nr_ano_modelo)
