WITH RECURSIVE fates AS (
    SELECT ds_placa, ds_status AS outcome, ds_motivo_erro AS last_reason FROM ${plate_details_cycle}
), cycles AS (
    SELECT -1 AS cycle_no, ds_placa, ds_status, ds_motivo_erro, nr_tentativas, dt_insercao, false AS is_picked
    FROM plate_queue
    UNION ALL
    SELECT *, cycle_no = 3 OR row_number() OVER (ORDER BY strpos('PEN', ds_status), dt_insercao DESC, ds_placa) <= 10
    FROM (
        SELECT cycle_no + 1, ds_placa, if(is_picked, outcome, ds_status), if(is_picked, last_reason, ds_motivo_erro),
               nr_tentativas + is_picked::INT, dt_insercao
        FROM cycles JOIN fates USING (ds_placa)
    ) following (cycle_no, ds_placa, ds_status, ds_motivo_erro, nr_tentativas, dt_insercao)
    WHERE cycle_no <= 3 AND ds_status IN ('P', 'E', 'N')
)
SELECT TIMESTAMP '2025-11-17 02:00:00' + to_minutes(3 * cycle_no) AS cycle_at, ds_placa, stage,
       if(stage = 'picked', cycles.ds_status, 'P') AS status_before,
       if(stage = 'picked', 'P', outcome) AS ds_status,
       if(stage = 'picked', ds_motivo_erro, last_reason) AS ds_motivo_erro,
       nr_tentativas + 1 AS nr_tentativas
FROM cycles JOIN fates USING (ds_placa), (VALUES ('picked'), ('resolved')) stages (stage)
WHERE is_picked
