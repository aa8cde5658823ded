SELECT cycle_at, count(*) FILTER (stage = 'picked') AS n_picked,
       count(*) FILTER (stage = 'picked' AND status_before = 'P') AS n_taken_up,
       count(*) FILTER (ds_status = 'S') AS success, count(*) FILTER (ds_status = 'I') AS invalid,
       count(*) FILTER (ds_status = 'E') AS retry,
       (
           (SELECT count(*) FROM plate_queue WHERE ds_status IN ('P', 'E', 'N'))
           - sum(success + invalid) OVER (ORDER BY cycle_at)
       )::BIGINT AS pending_after
FROM ${queue_status_log}
GROUP BY cycle_at
