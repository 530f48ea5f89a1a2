SELECT tipo, fecha, hora, grupo_parlamentario AS group_code, g.recibido AS group_received,
    r.recibido AS result_received, g.presentes / nullif(r.presentes, 0) AS present_share
FROM acta_grupo g JOIN acta_resultado r USING (tipo, fecha, hora)
WHERE g.recibido BETWEEN r.recibido - INTERVAL 1 HOUR AND r.recibido + INTERVAL 1 HOUR
