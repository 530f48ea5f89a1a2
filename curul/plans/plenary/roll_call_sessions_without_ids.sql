SELECT tipo, legislatura, valid_date(fecha) AS session_date, valid_time(hora) AS session_time, quorum,
    of_vote[1] AS subject, (SELECT min(filename) FROM plenos p WHERE p.fecha = s.fecha) AS plenary_file
FROM (
    SELECT DISTINCT tipo, periodo_parlamentario, periodo_anual, legislatura, fecha, hora, quorum,
        if(tipo = 'votacion', [asunto, presidente, etiquetas], NULL) AS of_vote
    FROM acta_resultado WHERE tipo IN ('asistencia', 'votacion')
) s
