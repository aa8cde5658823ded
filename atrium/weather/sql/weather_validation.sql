WITH docs AS (
    SELECT *, CASE WHEN json_valid(body_json) THEN body_json END::JSON AS doc FROM api_responses
    WHERE endpoint = 'weather'
), days AS (
    SELECT response_id, unnest(doc -> '$.results.forecast[*]') AS part FROM docs
), required AS (
    SELECT response_id, 'bad_results' AS fault, doc -> 'results' AS part, unnest(['city', 'temp', 'humidity']) AS field
    FROM docs
    UNION ALL
    SELECT response_id, 'bad_day', part,
           unnest(['date', 'full_date', 'weekday', 'max', 'min', 'humidity', 'cloudiness', 'rain', 'rain_probability',
                   'wind_speedy', 'sunrise', 'sunset', 'moon_phase', 'description', 'condition'])
    FROM days
), checked AS (
    SELECT response_id, fault, field, json_type(part, '$.' || field) AS kind, part ->> ('$.' || field) AS written,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR kind = 'VARCHAR' AND regexp_full_match(written, '-?\d+(\.\d+)?')
                THEN try_cast(written AS DOUBLE) END AS figure,
           CASE WHEN field IN ('temp', 'rain') THEN figure IS NOT NULL
                WHEN field IN ('max', 'min', 'humidity', 'cloudiness', 'rain_probability')
                    THEN figure = floor(figure) AND figure BETWEEN -2147483648 AND 2147483647
                ELSE kind = 'VARCHAR' END AS is_proper
    FROM required
), faults AS (
    SELECT response_id, list(fault) FILTER (is_proper IS NOT TRUE) AS faults,
           bool_and(strftime(try_strptime(written, '%d/%m/%Y'), '%d/%m/%Y') IS NOT DISTINCT FROM written)
               FILTER (field = 'full_date') AS has_real_dates
    FROM checked
    GROUP BY response_id
)
SELECT response_id, id_cidade, run_at,
       CASE WHEN id_cidade IS NULL THEN 'no_city'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (doc -> 'valid_key')::VARCHAR IS DISTINCT FROM 'true' THEN 'invalid_key'
            WHEN json_type(doc, '$.results.forecast') IS DISTINCT FROM 'ARRAY' OR list_contains(faults, 'bad_results')
                THEN 'bad_results'
            WHEN list_contains(faults, 'bad_day') THEN 'bad_day'
            WHEN NOT has_real_dates THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(doc, '$.results.forecast')::INT END AS n_days
FROM docs JOIN faults USING (response_id)
