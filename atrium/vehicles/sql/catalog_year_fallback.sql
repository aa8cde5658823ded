WITH vehicles AS ${distinct_vehicles}, candidates AS (
    SELECT *, row_number() OVER (PARTITION BY ds_marca, ds_modelo ORDER BY model_pos DESC, model_code DESC) = 1
           AS is_chosen
    FROM ${catalog_candidates}
), entries AS ${catalog_entries}, fits AS (
    SELECT ds_marca, ds_modelo, nr_ano_modelo, model_code, entry_no, year_code, is_chosen
    FROM vehicles JOIN candidates USING (ds_marca, ds_modelo) JOIN entries USING (model_code)
    WHERE nr_ano_modelo::VARCHAR = CASE WHEN contains(year_code, '-') THEN split_part(year_code, '-', 1)
                                        WHEN year_code IS NOT NULL THEN regexp_extract(year_label, '\S+') END
    QUALIFY row_number() OVER (
        PARTITION BY ds_marca, ds_modelo, nr_ano_modelo ORDER BY is_chosen DESC, model_pos, model_code, entry_no
    ) = 1
), years AS (
    SELECT model_code, string_agg(year_label, ', ' ORDER BY entry_no) AS labels
    FROM entries WHERE entry_no <= 10 GROUP BY model_code
), chosen AS (
    SELECT ds_marca, ds_modelo, model_label, coalesce(labels, '') AS labels
    FROM candidates LEFT JOIN years USING (model_code) WHERE is_chosen
)
SELECT ds_marca, ds_modelo, nr_ano_modelo, model_code AS cd_modelo, entry_no, year_code AS cd_ano_combustivel,
       is_chosen IS FALSE AS fl_busca_alternativa,
       CASE WHEN is_chosen IS NOT TRUE THEN model_label END AS original_label,
       CASE WHEN is_chosen IS NOT TRUE THEN labels END AS ds_anos_disponiveis
FROM vehicles LEFT JOIN fits USING (ds_marca, ds_modelo, nr_ano_modelo) LEFT JOIN chosen USING (ds_marca, ds_modelo)
