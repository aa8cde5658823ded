SELECT id_shopping, id_contrato, id_luc, count(DISTINCT dt_competencia) AS n,
       [sum(cents) FILTER (id_conta IN ('200102', '200105', '200117', '200139', '300106')),
        sum(cents) FILTER (id_conta IN ('300104', '300105')),
        sum(cents) FILTER (id_conta IN ('200001', '200015')),
        sum(cents) FILTER (id_conta IN ('300001', '300006')),
        sum(cents) FILTER (
            account BETWEEN 200001 AND 200009 OR account BETWEEN 200011 AND 200016 OR account BETWEEN 200018 AND 200025
            OR account BETWEEN 200027 AND 200035
            OR account IN (200037, 200040, 200041, 200050, 200052, 200102, 200104, 200105)
            OR account BETWEEN 200108 AND 200110 OR account BETWEEN 200113 AND 200117 OR account BETWEEN 200119
                AND 200125
            OR account IN (200139, 200140, 200158, 200159, 200160, 200162)
            OR account BETWEEN 300001 AND 300003 OR account BETWEEN 300005 AND 300007
            OR account IN (300011, 300020, 300021, 300101, 300102) OR account BETWEEN 300104 AND 300107
            OR account IN (400001, 400010, 600001, 600002, 600010)),
        sum(cents) FILTER (id_conta IN ('300101', '300102', '300104', '300105'))] AS sums
FROM (SELECT *, CASE WHEN regexp_full_match(id_conta, '\d{6}') THEN try_cast(id_conta AS INT) END AS account
    FROM ${span_entries})
WHERE entry_kind = 'faturamento'
GROUP BY id_shopping, id_contrato, id_luc
