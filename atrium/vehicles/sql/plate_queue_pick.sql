SELECT row_number() OVER (ORDER BY strpos('PEN', ds_status), dt_insercao DESC, ds_placa)::INT AS pick_no,
       ds_placa, ds_status, nr_tentativas, dt_insercao
FROM plate_queue
WHERE ds_status IN ('P', 'E', 'N')
QUALIFY pick_no <= 10
