WITH held AS (
    SELECT id_shopping, id_luc, try_strptime(dt_competencia, '%Y%m') AS held_in, min(id_contrato) AS contract
    FROM store_occupancy
    WHERE regexp_full_match(dt_competencia, '\d{4}(0[1-9]|1[0-2])') AND dt_competencia BETWEEN '190001' AND '202510'
    GROUP BY ALL
)
SELECT id_shopping, id_luc, strftime(held_in + INTERVAL 1 MONTH, '%Y%m') AS first_period,
       strftime(held_again - INTERVAL 1 MONTH, '%Y%m') AS last_period,
       (datediff('month', held_in, held_again) - 1)::INT AS n_months, contract AS previous_contract, next_contract
FROM (
    SELECT *, lead(held_in, 1, TIMESTAMP '2025-11-01') OVER unit AS held_again,
           lead(contract) OVER unit AS next_contract
    FROM held
    WINDOW unit AS (PARTITION BY id_shopping, id_luc ORDER BY held_in)
)
WHERE n_months > 0
