WITH monthly AS (
    SELECT person, date_trunc('month', valid_date(fecha)) AS begins, count(*) AS checks,
        count(*) FILTER (resultado = 'PRE') AS present
    FROM current_marks WHERE tipo = 'asistencia' GROUP BY ALL
)
SELECT m.person, strftime(m.begins, '%Y-%m') AS month, m.checks, m.present,
    sum(e.present) / sum(e.checks) * 100 AS rolling_percentage
FROM monthly m JOIN monthly e ON e.person = m.person AND date_diff('month', e.begins, m.begins) BETWEEN 0 AND 11
GROUP BY m.person, m.begins, m.checks, m.present
