WITH averages AS (
    SELECT report_month, id_shopping, id_contrato, id_luc, count(DISTINCT dt_competencia) AS n,
           sum((vl_valor * 100)::BIGINT) AS cents,
           ((2 * cents + sign(cents) * n) // nullif(2 * n, 0) * 0.01)::DECIMAL(25, 2) AS media_venda
    FROM store_ledger
    JOIN generate_series(DATE '2024-11-01', DATE '2025-10-01', INTERVAL 1 MONTH) months(report_month)
      ON dt_movimento BETWEEN report_month - INTERVAL 11 MONTH AND last_day(report_month)
    WHERE entry_kind = 'venda' AND id_contrato IS NOT NULL AND id_luc IS NOT NULL
    GROUP BY report_month, id_shopping, id_contrato, id_luc
)
SELECT strftime(report_month, '%Y%m') AS report_period, id_shopping, id_contrato, id_luc, a.n AS qtd_competencias,
       a.media_venda, (a.media_venda - earlier.media_venda)::DECIMAL(25, 2) AS media_change
FROM averages a
LEFT JOIN (SELECT * REPLACE (report_month + INTERVAL 1 MONTH AS report_month) FROM averages) earlier
    USING (report_month, id_shopping, id_contrato, id_luc)
