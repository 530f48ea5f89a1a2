SELECT tipo, fecha, hora, corrected AS congressperson_slug, member_id AS congressperson_id, resultado,
    EXISTS (SELECT 1 FROM acta_resultado r WHERE r.tipo = m.tipo AND r.fecha = m.fecha AND r.hora = m.hora)
        AS has_session
FROM marks m
WHERE tipo IN ('asistencia', 'votacion')
