SELECT *, row_number() OVER (PARTITION BY tipo ORDER BY month NULLS FIRST)::INT AS place
FROM (
    SELECT tipo, strftime(valid_date(fecha), '%Y-%m') AS month, count(*) AS total
    FROM acta_resultado WHERE tipo IN ('asistencia', 'votacion') GROUP BY ALL
)
QUALIFY place <= 100
