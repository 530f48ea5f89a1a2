WITH positions AS (
    SELECT fecha, hora, grupo_parlamentario AS code, resultado FROM ballots
    GROUP BY fecha, hora, grupo_parlamentario, resultado
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY fecha, hora, grupo_parlamentario)
)
SELECT a.code AS group_a, b.code AS group_b, count(*) AS shared, count(*) FILTER (a.resultado = b.resultado) AS agreed,
    count(*) FILTER (a.resultado = b.resultado) / count(*) AS agreement
FROM positions a JOIN positions b USING (fecha, hora)
WHERE a.code < b.code
GROUP BY a.code, b.code
