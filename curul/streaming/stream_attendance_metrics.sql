SELECT person, count(*) AS marks, count(*) FILTER (resultado = 'PRE') AS present,
    count(*) FILTER (resultado = 'AUS') AS absent, count(*) FILTER (resultado IN ('LE', 'LO', 'LP')) AS license_total,
    count(*) FILTER (resultado IN ('FA', 'F')) AS other_total,
    count(*) FILTER (resultado = 'PRE') / count(*) * 100 AS present_percentage, max(recibido) AS last_received
FROM marks WHERE tipo = 'asistencia'
GROUP BY person
