WITH files AS (
    SELECT *, regexp_replace(file_path, '[^/]*$', '') AS folder, regexp_extract(file_path, '[^/]*$') AS filename,
           ends_with(filename, '.csv') AND NOT starts_with(filename, '.') AS visible
    FROM landed_files
), folders AS (
    SELECT folder, count(DISTINCT file_path) FILTER (visible) AS csv_files FROM files GROUP BY folder
), latest AS (
    SELECT folder, upload_id, filename, modified_at, octet_length(file_bytes) AS size_bytes
    FROM files
    WHERE visible
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, upload_id DESC) = 1
)
SELECT *,
       CASE WHEN upload_id IS NULL THEN 'no_data' WHEN size_bytes = 0 THEN 'empty'
            WHEN size_bytes > 5242880000 THEN 'too_large' ELSE 'ok' END AS guard
FROM folders LEFT JOIN latest USING (folder)
