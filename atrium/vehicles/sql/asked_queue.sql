SELECT *, ds_status IN ('P', 'E', 'N') AS is_pending,
       upper(trim(translate(ds_placa, '- ', ''), chr(9) || chr(10) || chr(13))) AS asked,
       regexp_full_match(asked, '[A-Z]{3}[0-9][A-Z0-9][0-9]{2}') AS is_valid
FROM plate_queue
