SELECT model_code AS cd_modelo, entry_no, brand_code AS cd_marca, title AS ds_modelo_api,
       ano_modelo AS nr_ano_modelo_api, coalesce(string_split(year_code, '-')[2], '1') AS fuel_code,
       combustivel AS ds_combustivel, nullif(combustivel[1], '') AS ds_sigla_combustivel, cd_tabela, valor AS vl_texto,
       CASE WHEN regexp_full_match(bare, '[+-]?\d{1,12}(,\d+)?')
            THEN try_cast(replace(bare, ',', '.') AS DECIMAL(15, 2)) END AS vl_numerico,
       mes_referencia AS ds_mes_referencia,
       CASE WHEN len(pieces) = 2 THEN list_position(
           ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',
            'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'], trim(pieces[1], ' ')
       ) END AS nr_mes_referencia,
       CASE WHEN len(pieces) = 2 AND regexp_full_match(pieces[2], ' *\d{1,9} *')
            THEN try_cast(pieces[2] AS INT) END AS nr_ano_referencia,
       autenticacao AS cd_autenticacao
FROM (
    SELECT *, trim(replace(replace(valor, 'R$', ''), '.', ''), ' ') AS bare,
           string_split(lower(mes_referencia), ' de ') AS pieces
    FROM ${catalog_entries} JOIN ${catalog_titles} USING (model_label)
    WHERE valor IS NOT NULL
)
