WITH entries AS ${car_entries}, homes AS (
    SELECT ds_placa, ds_sigla AS home_mall
    FROM entries
    GROUP BY ds_placa, ds_sigla
    QUALIFY row_number() OVER (PARTITION BY ds_placa ORDER BY count(DISTINCT visit_date) DESC, ds_sigla) = 1
), gaps AS (
    SELECT ds_placa, max(gap)::INT AS longest_gap_days
    FROM (
        SELECT ds_placa, visit_date - lag(visit_date) OVER (PARTITION BY ds_placa ORDER BY visit_date) AS gap
        FROM (SELECT DISTINCT ds_placa, visit_date FROM entries)
    )
    GROUP BY ds_placa
)
SELECT ds_placa, count(*) AS n_entries, count(DISTINCT visit_date) AS visit_days, count(DISTINCT ds_sigla) AS n_malls,
       home_mall, min(read_at) AS first_seen, max(read_at) AS last_seen, longest_gap_days
FROM entries JOIN homes USING (ds_placa) JOIN gaps USING (ds_placa)
GROUP BY ALL
