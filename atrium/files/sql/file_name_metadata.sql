WITH files AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS filename
    FROM landed_files
    WHERE starts_with(file_path, 'drop/') AND ends_with(file_path, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, upload_id DESC) = 1
), parts AS (
    SELECT *,
           string_split(replace(filename, '.csv', ''), '_') AS pieces,
           regexp_full_match(filename, '(?s).+(_\d{4}(_\d\d){5}){2}\.csv') AS is_timed,
           try_strptime(filename[-43:-25], '%Y_%m_%d_%H_%M_%S') AS starts,
           try_strptime(filename[-23:-5], '%Y_%m_%d_%H_%M_%S') AS ends
    FROM files
)
SELECT file_path, filename,
       CASE WHEN regexp_matches(filename, '(?s)._\d{4}_\d\d_\d\d')
                THEN regexp_extract(filename, '(?s)^(.+?)_\d{4}_\d\d_\d\d', 1)
            WHEN len(pieces) > 1 THEN pieces[1] || '_' || pieces[2]
            ELSE 'outros' END AS categoria,
       CASE WHEN is_timed AND ends IS NOT NULL THEN starts END AS file_start_ts,
       CASE WHEN is_timed AND starts IS NOT NULL THEN ends END AS file_end_ts,
       etag, modified_at AS last_modified, octet_length(file_bytes) AS size_bytes
FROM parts
