WITH matches AS ${catalog_year_fallback}, prices AS (
    SELECT ds_marca, ds_modelo, nr_ano_modelo, ds_modelo_api, nr_ano_modelo_api, fl_busca_alternativa,
           title AS ds_modelo_original, ds_anos_disponiveis, cd_marca, cd_modelo, cd_ano_combustivel, ds_combustivel,
           ds_sigla_combustivel, cd_tabela, vl_texto, vl_numerico, ds_mes_referencia, nr_mes_referencia,
           nr_ano_referencia, cd_autenticacao, 1 AS nr_tipo_veiculo, TIMESTAMP '2025-11-17 04:00:00' AS dt_consulta
    FROM matches
    JOIN ${catalog_price_parse} USING (cd_modelo, entry_no)
    LEFT JOIN ${catalog_titles} ON model_label = original_label
)
SELECT ds_marca, ds_modelo, nr_ano_modelo,
       CASE WHEN n_candidates = 0 THEN 'I' WHEN vl_texto IS NULL THEN 'E' ELSE 'S' END AS ds_status,
       CASE WHEN n_candidates = 0 THEN 'NO_MATCH' WHEN entry_no IS NULL THEN 'YEAR_NOT_FOUND'
            WHEN vl_texto IS NULL THEN 'API_ERROR' END AS ds_motivo_erro,
       prices.* EXCLUDE (ds_marca, ds_modelo, nr_ano_modelo)
FROM matches
JOIN ${catalog_keyword_match} USING (ds_marca, ds_modelo)
LEFT JOIN prices USING (ds_marca, ds_modelo, nr_ano_modelo)
