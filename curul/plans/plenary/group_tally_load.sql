SELECT tipo, fecha, hora, group_code, parliamentary_group_id,
    EXISTS (SELECT 1 FROM acta_resultado r WHERE r.tipo = g.tipo AND r.fecha = g.fecha AND r.hora = g.hora)
        AS has_session,
    CASE WHEN tipo = 'asistencia' THEN if(total <> 0, presentes / nullif(total, 0) * 100, 0) END AS present_percentage,
    CASE WHEN tipo = 'asistencia' THEN if(total <> 0, ausentes / nullif(total, 0) * 100, 0) END AS absent_percentage,
    CASE WHEN tipo = 'asistencia' THEN if(total <> 0, licencias / nullif(total, 0) * 100, 0) END AS license_percentage,
    CASE WHEN tipo = 'asistencia' THEN if(total <> 0, otros / nullif(total, 0) * 100, 0) END AS other_percentage
FROM group_tallies g
