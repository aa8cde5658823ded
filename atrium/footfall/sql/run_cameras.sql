WITH units AS (
    SELECT * FROM ${unit_mentions}
    QUALIFY row_number() OVER (PARTITION BY run_at, id_unit ORDER BY response_id DESC, place DESC) = 1
), answers AS (
    SELECT * FROM ${directory_documents}
    QUALIFY row_number() OVER (PARTITION BY endpoint, run_at, object_id ORDER BY response_id DESC) = 1
), cameras AS (
    SELECT run_at, object_id AS id_unit, unnest(doc ->> '$.videos[*].id') AS id_camera FROM answers
    WHERE endpoint = 'unit'
), names AS (
    SELECT run_at, object_id AS id_camera, nullif(trim(doc ->> 'name', ' '), '') AS ds_camera
    FROM answers WHERE endpoint = 'video'
)
SELECT DISTINCT units.id_unit, id_camera, ds_camera, id_shopping, ds_sigla, units.ds_shopping, run_at AS dt_criacao
FROM units
JOIN cameras USING (run_at, id_unit)
LEFT JOIN names USING (run_at, id_camera)
JOIN ${unit_mall_match} m ON m.id_unit = units.id_unit AND m.ds_shopping IS NOT DISTINCT FROM units.ds_shopping
WHERE id_camera <> ''
