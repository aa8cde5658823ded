WITH offered AS ${run_cameras}
SELECT o.dt_criacao AS run_at, count(*) - count(stored.id_unit) AS rows_inserted, count(stored.id_unit) AS rows_updated,
       count(stored.id_unit) FILTER (
           o.ds_camera IS DISTINCT FROM stored.ds_camera OR o.ds_shopping IS DISTINCT FROM stored.ds_shopping
       ) AS rows_changed,
       count(*) - count(o.ds_sigla) AS rows_unmapped
FROM offered o ASOF LEFT JOIN offered stored
  ON o.id_unit = stored.id_unit AND o.id_camera = stored.id_camera AND o.dt_criacao > stored.dt_criacao
GROUP BY 1
