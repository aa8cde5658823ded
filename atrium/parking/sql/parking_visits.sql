WITH single AS (
    SELECT * FROM ${cleaned_reads}
    WHERE is_valid AND direction IN ('in', 'out') AND ds_sigla IS NOT NULL AND read_at IS NOT NULL
    WINDOW car AS (PARTITION BY ds_placa, ds_sigla ORDER BY read_at, read_id)
    QUALIFY (lag(direction) OVER car = direction AND lag(read_at) OVER car >= read_at - INTERVAL 60 SECOND) IS NOT TRUE
), followed AS (
    SELECT *, lead(read_id) OVER car AS next_id, lead(read_at) OVER car AS next_at,
           lead(direction) OVER car = 'out' AND next_at <= read_at + INTERVAL 24 HOUR AS has_left
    FROM single
    WINDOW car AS (PARTITION BY ds_placa, ds_sigla ORDER BY read_at, read_id)
)
SELECT read_id AS entry_read_id, ds_sigla, ds_placa, read_at AS entered_at,
       CASE WHEN has_left THEN next_id END AS exit_read_id, CASE WHEN has_left THEN next_at END AS left_at,
       CASE WHEN has_left THEN (epoch_us(next_at) - epoch_us(read_at)) // 1000000 END AS stay_seconds
FROM followed
WHERE direction = 'in'
