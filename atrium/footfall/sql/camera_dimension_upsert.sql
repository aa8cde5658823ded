SELECT * FROM ${run_cameras} QUALIFY dt_criacao = max(dt_criacao) OVER (PARTITION BY id_unit, id_camera)
