WITH checks AS (
    SELECT person, fecha, resultado, try_cast(fecha || ' ' || hora AS TIMESTAMP) AS held,
        count(*) FILTER (resultado IS DISTINCT FROM 'AUS') OVER in_order AS breaks,
        lead(hora) OVER in_order IS NULL AS is_last
    FROM current_marks WHERE tipo = 'asistencia'
    WINDOW in_order AS (PARTITION BY person ORDER BY fecha, hora)
)
SELECT person, min(held) AS started, max(held) AS ended, count(*) AS checks, count(DISTINCT fecha) AS days,
    bool_or(is_last) AS ongoing
FROM checks WHERE resultado = 'AUS'
GROUP BY person, breaks HAVING count(*) >= 3
