SELECT flow.*, ds_sigla
FROM ${people_flow_upsert} flow
LEFT JOIN (
    SELECT id_camera, ds_sigla FROM ${camera_dimension_upsert}
    QUALIFY row_number() OVER (PARTITION BY id_camera ORDER BY dt_criacao DESC, id_unit) = 1
) USING (id_camera)
