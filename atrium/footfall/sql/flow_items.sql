SELECT page_id, item_no::INT AS item_no, id_camera, run_at, item.created_at,
       CASE WHEN regexp_full_match(item.created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
            THEN try_strptime(item.created_at[:19], '%Y-%m-%dT%H:%M:%S') - INTERVAL 3 HOUR END AS dt_fluxo,
       coalesce(item.direction_in.total, 0) AS nr_entrada, coalesce(item.direction_out.total, 0) AS nr_saida,
       CASE WHEN coalesce(id_camera, '') = '' THEN 'no_camera'
            WHEN dt_fluxo IS NULL THEN 'bad_time'
            WHEN run_at::DATE - dt_fluxo::DATE NOT BETWEEN 1 AND days_back + 1 THEN 'out_of_range' END AS reason
FROM (SELECT *, unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_no FROM flow_pages)
