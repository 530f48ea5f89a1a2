SELECT tipo, fecha, hora, person, resultado, grupo_parlamentario, recibido, deliveries
FROM current_marks
JOIN (SELECT tipo, fecha, hora, person, count(*) AS deliveries FROM usable_marks GROUP BY ALL)
    USING (tipo, fecha, hora, person)
