SELECT id_shopping, id_contrato, id_luc, n AS qtd_competencias, means[1] AS amm, means[2] AS aluguel_variavel,
       means[3] AS condominio, means[4] AS fundo_promocao, means[5] AS faturamento_total,
       greatest(means[6], 0) AS co_percentual
FROM (
    SELECT *, [((2 * total + sign(total) * n) // nullif(2 * n, 0) * 0.01)::DECIMAL(25, 2) FOR total IN sums] AS means
    FROM ${charge_sums}
)
