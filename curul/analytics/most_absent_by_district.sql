SELECT district, row_number() OVER (PARTITION BY district ORDER BY absences / checks DESC, checks DESC, cv_id)::INT
    AS place,
    cv_id, checks, absences, absences / checks * 100 AS absence_percentage
FROM (
    SELECT member_id AS cv_id, count(*) AS checks, count(*) FILTER (resultado = 'AUS') AS absences
    FROM current_marks WHERE tipo = 'asistencia' GROUP BY ALL HAVING count(*) >= 20
)
JOIN (SELECT hoja_vida_id AS cv_id, min(postula_distrito) AS district FROM members GROUP BY ALL) USING (cv_id)
QUALIFY place <= 5
