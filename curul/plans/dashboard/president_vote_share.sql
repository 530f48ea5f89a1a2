SELECT presidente AS president, count(*) AS total, 100 * count(*) / sum(count(*)) OVER () AS share
FROM acta_resultado WHERE tipo = 'votacion'
GROUP BY presidente
