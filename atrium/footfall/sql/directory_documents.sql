SELECT *, body_json::JSON AS doc
FROM (SELECT * REPLACE (CASE WHEN json_valid(body_json) THEN body_json END AS body_json) FROM api_responses)
WHERE json_type(body_json, CASE endpoint WHEN 'units' THEN '$.items' WHEN 'unit' THEN '$.videos'
    ELSE '$.name' END) <> 'NULL'
