SELECT strftime(valid_date(fecha), '%Y-%m') AS month, count(*) AS votes,
    sum((votos_si >= quorum)::INT)::BIGINT AS approved, sum((votos_si < quorum)::INT)::BIGINT AS rejected
FROM acta_resultado WHERE tipo = 'votacion'
GROUP BY ALL
