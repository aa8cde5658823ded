WITH RECURSIVE documents AS (
    SELECT endpoint, response_id, run_at, CASE WHEN json_valid(body_json) THEN body_json::JSON END AS value
    FROM api_responses
), fields AS (
    SELECT endpoint, response_id, run_at, '$' AS path, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS value
    FROM documents
    UNION ALL
    SELECT endpoint, response_id, run_at, path || child.step, child.value
    FROM (
        SELECT *, unnest(
            CASE json_type(value)
                WHEN 'ARRAY' THEN [{step: '[]', value: element} FOR element IN json_extract(value, '$[*]')]
                WHEN 'OBJECT' THEN [
                    {step: '.' || key, value: json_extract(value, '$.*')[place]}
                    FOR key, place IN json_keys(value)
                    IF NOT list_contains(json_keys(value)[place + 1:], key)
                ]
            END
        ) AS child
        FROM fields
    )
)
SELECT endpoint, path,
       CASE WHEN value IS NULL THEN 'malformed' WHEN json_type(value) = 'ARRAY' THEN 'list'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('OBJECT', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            ELSE 'number' END AS kind,
       count(*) AS n_values, count(DISTINCT response_id) AS n_responses, min(run_at) AS first_run,
       max(run_at) AS last_run
FROM fields
GROUP BY ALL
