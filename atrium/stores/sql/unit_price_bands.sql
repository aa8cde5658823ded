SELECT id_shopping, id_luc, band_no::INT AS band_no, qt_metragem, band.amm_m2, band.cdu_m2,
       round(qt_metragem::DECIMAL(20, 2) * band.amm_m2, 2)::DECIMAL(25, 2) AS asking_rent
FROM store_units
LEFT JOIN (SELECT ds_sigla, unnest(price_bands) AS band, generate_subscripts(price_bands, 1) AS band_no FROM malls)
       ON ds_sigla = id_shopping AND band.categoria = ds_subtipo_luc AND band.piso = ds_nivel
      AND qt_metragem BETWEEN band.abl_inicial AND band.abl_final
