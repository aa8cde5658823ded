WITH RECURSIVE plates AS (
    SELECT * FROM ${cleaned_reads} WHERE length(ds_placa) = 7
), links AS (
    SELECT DISTINCT a.ds_placa, b.ds_placa AS other
    FROM plates a
    JOIN (SELECT *, epoch_us(read_at) // 10000000 + unnest([-1, 0, 1]) AS near FROM plates) b
      ON (a.ds_sigla = b.ds_sigla AND a.gate_code = b.gate_code AND a.direction = b.direction)
     AND epoch_us(a.read_at) // 10000000 = near
    WHERE abs(epoch_us(a.read_at) - epoch_us(b.read_at)) <= 10000000
      AND len([i FOR i IN range(1, 8) IF a.ds_placa[i] <> b.ds_placa[i]]) = 1
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.ds_placa, links.other FROM reached JOIN links ON links.ds_placa = reached.other
), counts AS (
    SELECT ds_placa, count(*) AS n_reads FROM plates GROUP BY ds_placa
)
SELECT reached.ds_placa, own.n_reads, first(other ORDER BY theirs.n_reads DESC, other) AS likely_plate,
       count(*) AS group_size
FROM reached JOIN counts own USING (ds_placa) JOIN counts theirs ON theirs.ds_placa = other
GROUP BY ALL
