WITH RECURSIVE links AS (
    SELECT DISTINCT id_shopping, a.id_luc, b.id_luc AS other
    FROM store_occupancy a JOIN store_occupancy b USING (id_shopping, id_contrato, dt_competencia)
), reached AS (
    SELECT DISTINCT id_shopping, id_luc, id_luc AS other FROM store_occupancy
    UNION
    SELECT r.id_shopping, r.id_luc, l.other FROM reached r JOIN links l ON l.id_shopping = r.id_shopping
           AND l.id_luc = r.other
)
SELECT r.id_shopping, r.id_luc, min(other) AS group_luc, count(DISTINCT other) AS group_units,
       count(DISTINCT id_contrato) AS group_contracts
FROM reached r JOIN store_occupancy o ON o.id_shopping = r.id_shopping AND o.id_luc = other
GROUP BY ALL
