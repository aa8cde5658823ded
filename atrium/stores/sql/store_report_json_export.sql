SELECT * REPLACE (
    abl::DOUBLE AS abl, vitrine::DOUBLE AS vitrine, media_venda::DOUBLE AS media_venda, venda_m2::DOUBLE AS venda_m2,
    amm::DOUBLE AS amm, amm_m2::DOUBLE AS amm_m2, aluguel_variavel::DOUBLE AS aluguel_variavel,
    condominio::DOUBLE AS condominio, condominio_m2::DOUBLE AS condominio_m2, fundo_promocao::DOUBLE AS fundo_promocao,
    fundo_promocao_m2::DOUBLE AS fundo_promocao_m2, faturamento_total::DOUBLE AS faturamento_total,
    co_percentual::DOUBLE AS co_percentual, cdu_m2::DOUBLE AS cdu_m2
)
FROM ${store_report}
