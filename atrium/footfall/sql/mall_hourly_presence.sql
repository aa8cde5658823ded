WITH RECURSIVE hours AS (
    SELECT *, row_number() OVER (PARTITION BY ds_sigla, hour_start::DATE ORDER BY hour_start) AS nth
    FROM (
        SELECT ds_sigla, date_trunc('hour', dt_fluxo) AS hour_start, sum(nr_entrada)::BIGINT AS nr_entrada,
               sum(nr_saida)::BIGINT AS nr_saida
        FROM ${mall_flow}
        WHERE ds_sigla IS NOT NULL
        GROUP BY 1, 2
    )
), presence AS (
    SELECT *, greatest(nr_entrada - nr_saida, 0) AS people_inside FROM hours WHERE nth = 1
    UNION ALL
    SELECT h.*, greatest(people_inside + h.nr_entrada - h.nr_saida, 0)
    FROM presence p JOIN hours h ON h.ds_sigla = p.ds_sigla AND h.hour_start::DATE = p.hour_start::DATE
        AND h.nth = p.nth + 1
)
SELECT * EXCLUDE (nth) FROM presence
