SELECT * FROM (
    SELECT person, fecha, b.hora AS vote_time, b.resultado AS vote, c.hora AS check_time, c.resultado AS check_result
    FROM ballots b JOIN current_marks c USING (person, fecha)
    WHERE c.tipo = 'asistencia' AND c.hora <= b.hora
    QUALIFY c.hora = max(c.hora) OVER (PARTITION BY person, fecha, b.hora)
)
WHERE check_result IN ('AUS', 'LE', 'LO', 'LP')
