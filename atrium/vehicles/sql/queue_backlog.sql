SELECT ds_status, ds_motivo_erro, count(*) AS n_plates, count(*) / sum(count(*)) OVER () AS share,
       sum(nr_tentativas)::BIGINT AS total_attempts, max(nr_tentativas) AS max_attempts,
       min(dt_insercao) AS oldest_insert, max(dt_coleta) AS last_attempt
FROM plate_queue
GROUP BY ds_status, ds_motivo_erro
