SELECT row_number() OVER (
           ORDER BY strpos('PEN', ds_status), dt_insercao DESC,
                    ds_marca, ds_modelo, nr_ano_fabricacao, nr_ano_modelo, queue_id
       )::INT AS pick_no,
       queue_id, ds_marca, ds_modelo, nr_ano_fabricacao, nr_ano_modelo, ds_status, dt_insercao
FROM vehicle_queue
WHERE ds_status IN ('P', 'E', 'N')
QUALIFY pick_no <= 50
