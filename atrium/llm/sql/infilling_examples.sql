WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, sha256(concat('1:', doc_id)) AS digest FROM documents
), drawn AS (
    SELECT
        doc_id,
        body,
        n,
        ('0x' || digest[1:8])::BIGINT % (n + 1) AS one_cut,
        ('0x' || digest[9:16])::BIGINT % (n + 1) AS other_cut,
        CASE
            WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR ('0x' || digest[17:24])::BIGINT % 100 >= 90 THEN 'plain'
            WHEN ('0x' || digest[25:32])::BIGINT % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM hashed
), cut AS (
    SELECT
        *,
        substring(body, 1, least(one_cut, other_cut)) AS head,
        substring(body, least(one_cut, other_cut) + 1, abs(one_cut - other_cut)) AS middle,
        substring(body, greatest(one_cut, other_cut) + 1) AS tail
    FROM drawn
)
SELECT
    doc_id,
    n,
    form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(
        CASE form
            WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
            WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
            ELSE body
        END
    ) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
