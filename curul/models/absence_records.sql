SELECT person, count(*) FILTER (past) AS past_checks, count(*) FILTER (NOT past) AS future_checks,
    avg(missed) FILTER (NOT past) AS actual
FROM (
    SELECT person, fecha < '2025-01-01' AS past, (resultado IS NOT DISTINCT FROM 'AUS')::INT AS missed
    FROM current_marks WHERE tipo = 'asistencia'
)
GROUP BY person HAVING past_checks >= 10 AND future_checks >= 5
