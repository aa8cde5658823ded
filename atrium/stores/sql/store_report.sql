SELECT shopping, luc, abl, vitrine, lojista, segmento, atividade, contrato, vencimento, competencia, media_venda,
       venda_m2, amm, amm_m2, aluguel_variavel, condominio, condominio_m2, fundo_promocao, fundo_promocao_m2,
       faturamento_total, co_percentual, tipo_contrato, cdu_m2, status
FROM (
    SELECT *, 'LOCADO' AS status FROM ${occupied_stores}
    UNION ALL BY NAME SELECT *, 'LOJA-VAGA' AS status FROM ${vacant_stores}
    UNION ALL BY NAME SELECT *, 'LOJA-VAGA-SHELL' AS status FROM ${shell_stores}
)
