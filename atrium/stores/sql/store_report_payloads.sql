WITH items AS (
    SELECT shopping, abl,
           [shopping, luc, lojista, segmento, atividade, contrato, vencimento, competencia, tipo_contrato, status]
               AS texts,
           [abl, vitrine, media_venda, venda_m2, amm, amm_m2, aluguel_variavel, condominio, condominio_m2,
            fundo_promocao, fundo_promocao_m2, faturamento_total, co_percentual, cdu_m2] AS numbers
    FROM ${store_report_json_export}
), per_mall AS (
    SELECT ds_sigla, count(shopping) AS n_items,
           (sum(n_items) OVER (ORDER BY mall_no, ds_sigla) - n_items)::BIGINT AS n_earlier,
           coalesce(sum(24 - list_count(texts) - list_count(numbers)), 0)::BIGINT AS n_nulls,
           coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars,
           sum(abl) AS abl_total
    FROM malls LEFT JOIN items ON shopping = ds_sigla
    GROUP BY mall_no, ds_sigla
)
SELECT scope, ds_sigla AS shopping, 1::BIGINT AS organization_id, 24 AS n_fields, n_items,
       CASE WHEN n_items > 0 THEN if(scope = 'all', n_earlier, 0) + 1 END AS first_item,
       first_item + n_items - 1 AS last_item, n_nulls, text_chars, abl_total
FROM per_mall, (VALUES ('mall'), ('all')) scopes (scope)
