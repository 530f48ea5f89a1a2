WITH instants AS (
    SELECT tipo, fecha, hora, person, recibido, max(resultado) AS resultado FROM usable_marks GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY tipo, fecha, hora, person ORDER BY recibido)
    QUALIFY row_number() OVER history = 1 OR resultado IS DISTINCT FROM lag(resultado) OVER history
), histories AS (
    SELECT tipo, first(resultado ORDER BY recibido) AS first_result, last(resultado ORDER BY recibido) AS current_result,
        max(recibido)::DATE - min(recibido)::DATE AS days
    FROM changes
    GROUP BY tipo, fecha, hora, person
)
SELECT tipo, first_result, current_result, count(*) AS marks, avg(days) AS mean_days, max(days)::INT AS max_days
FROM histories
WHERE first_result IS DISTINCT FROM current_result
GROUP BY ALL
