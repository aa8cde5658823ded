SELECT id_camera, dt_fluxo, nr_entrada, nr_saida, run_at AS dt_criacao, page_id
FROM ${flow_items}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id_camera, dt_fluxo ORDER BY run_at DESC, page_id DESC, item_no DESC) = 1
