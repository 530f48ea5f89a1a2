WITH officials AS (
    SELECT tipo, fecha, hora, if(tipo = 'votacion', votos_si, presentes) AS official FROM acta_resultado
    QUALIFY row_number() OVER (PARTITION BY tipo, fecha, hora ORDER BY recibido DESC, official DESC NULLS LAST) = 1
),
by_group AS (
    SELECT tipo, fecha, hora, sum(if(tipo = 'votacion', votos_si, presentes))::BIGINT AS from_groups
    FROM (SELECT DISTINCT * FROM acta_grupo) GROUP BY tipo, fecha, hora
),
by_mark AS (
    SELECT tipo, fecha, hora, count(*) AS counted
    FROM current_marks WHERE resultado = if(tipo = 'votacion', 'SI', 'PRE') GROUP BY ALL
)
SELECT tipo, fecha, hora, official, from_groups, coalesce(counted, 0) AS from_marks
FROM (
    SELECT tipo, fecha, hora FROM acta_resultado
    UNION SELECT tipo, fecha, hora FROM acta_grupo
    UNION SELECT tipo, fecha, hora FROM acta_congresista
)
LEFT JOIN officials USING (tipo, fecha, hora)
LEFT JOIN by_group USING (tipo, fecha, hora)
LEFT JOIN by_mark USING (tipo, fecha, hora)
WHERE tipo IN ('asistencia', 'votacion') AND valid_date(fecha) IS NOT NULL AND valid_time(hora) IS NOT NULL
    AND (official = from_groups AND official = coalesce(counted, 0)) IS NOT TRUE
