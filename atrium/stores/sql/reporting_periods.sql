SELECT as_of, strftime(closed, '%Y%m') AS competencia_atual, strftime(closed, '%m/%Y') AS competencia,
       date_trunc('month', closed - INTERVAL 11 MONTH)::DATE AS data_inicial, last_day(closed) AS data_final
FROM (
    SELECT DISTINCT dt_movimento AS as_of, as_of - to_months(1 + (day(as_of) <= 10)::INT) AS closed
    FROM store_ledger
    WHERE dt_movimento IS NOT NULL
)
