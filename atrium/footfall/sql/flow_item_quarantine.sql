SELECT page_id, item_no, id_camera, created_at, reason FROM ${flow_items} WHERE reason IS NOT NULL
