WITH used AS (
    SELECT *, coalesce(len(report_items), 0) AS n_items, count(*) OVER (PARTITION BY id_camera, run_at) AS n_pages
    FROM flow_pages
    WHERE id_camera <> ''
    QUALIFY row_number() OVER (PARTITION BY id_camera, run_at, skip_n ORDER BY page_id DESC) = 1
), pulls AS (
    SELECT id_camera, run_at, n_pages, sum(n_items)::BIGINT AS n_elements, max(total_items) AS items_expected,
           list_sort(list_distinct(flatten(list(range(skip_n, skip_n + n_items))))) AS positions,
           last(n_items = 0 OR has_more IS NOT TRUE ORDER BY skip_n) AS has_ended
    FROM used
    GROUP BY ALL
)
SELECT id_camera, run_at, n_pages, len(positions) AS items_received, n_elements - len(positions) AS items_overlapping,
       items_expected,
       positions = range(len(positions)) AND (items_expected = len(positions)) IS NOT FALSE AND has_ended AS is_complete
FROM pulls
