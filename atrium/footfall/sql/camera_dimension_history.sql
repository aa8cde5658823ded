WITH seen AS (
    SELECT id_camera, dt_criacao AS run_at, id_unit, ds_camera, ds_shopping, ds_sigla
    FROM ${run_cameras}
    QUALIFY row_number() OVER (PARTITION BY id_camera, dt_criacao ORDER BY id_unit) = 1
), starts AS (
    SELECT * FROM seen
    QUALIFY [id_unit, ds_camera, ds_shopping, ds_sigla]
        IS DISTINCT FROM lag([id_unit, ds_camera, ds_shopping, ds_sigla]) OVER (PARTITION BY id_camera ORDER BY run_at)
), versions AS (
    SELECT id_camera, row_number() OVER in_time::INT AS version_no, id_unit, ds_camera, ds_shopping, ds_sigla,
           run_at AS valid_from, lead(run_at) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY id_camera ORDER BY run_at)
)
SELECT versions.*, max(run_at) AS last_seen
FROM versions JOIN seen USING (id_camera)
WHERE valid_to IS NULL OR run_at < valid_to
GROUP BY ALL
