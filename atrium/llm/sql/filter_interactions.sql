WITH RECURSIVE split AS (
    SELECT
        doc_id,
        coalesce(source, '') AS part,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM split
), letters (letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), fates AS (
    SELECT
        judged.*,
        filter_order,
        letter,
        strpos(filter_order, letter)::INTEGER AS step,
        contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged, orders, letters
    WHERE length(filter_order) = 5
)
SELECT
    part,
    filter_order,
    step,
    count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
