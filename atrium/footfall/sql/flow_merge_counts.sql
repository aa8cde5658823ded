WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY id_camera, dt_fluxo, run_at) AS n_items
    FROM ${flow_items}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_camera, dt_fluxo, run_at ORDER BY page_id DESC, item_no DESC) = 1
), merged AS (
    SELECT w.*, stored.nr_entrada AS old_entrada, stored.nr_saida AS old_saida
    FROM winners w ASOF LEFT JOIN winners stored
      ON w.id_camera = stored.id_camera AND w.dt_fluxo = stored.dt_fluxo AND w.run_at > stored.run_at
)
SELECT run_at, coalesce(sum(n_items), 0)::BIGINT AS items_kept, count(n_items) - count(old_entrada) AS rows_inserted,
       count(old_entrada) AS rows_updated,
       count(*) FILTER (nr_entrada <> old_entrada OR nr_saida <> old_saida) AS rows_changed,
       coalesce(sum(nr_entrada::BIGINT - old_entrada), 0)::BIGINT AS entrada_correction
FROM (SELECT DISTINCT run_at FROM flow_pages) LEFT JOIN merged USING (run_at)
GROUP BY run_at
