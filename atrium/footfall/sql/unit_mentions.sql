SELECT run_at, response_id, place, item ->> 'id' AS id_unit, nullif(trim(item ->> 'name', ' '), '') AS ds_shopping
FROM (
    SELECT *, unnest(doc -> '$.items[*]') AS item, generate_subscripts(doc -> '$.items[*]', 1) AS place
    FROM ${directory_documents}
    WHERE endpoint = 'units'
)
WHERE id_unit <> ''
