SELECT avg((resultado IS NOT DISTINCT FROM 'AUS')::INT) AS house_rate
FROM current_marks WHERE tipo = 'asistencia' AND fecha < '2025-01-01'
