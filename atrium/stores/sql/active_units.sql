SELECT *, trim(coalesce(id_luc_planta, id_luc), ' ') AS luc
FROM store_units
WHERE id_shopping IN (SELECT ds_sigla FROM malls) AND id_status = 'A' AND dt_desativacao IS NULL
    AND ds_tipo_luc <> 'QUIOSQUE'
