SELECT *, present / marks * 100 AS present_percentage, absent / marks * 100 AS absent_percentage,
    license_total / marks * 100 AS license_percentage, other_total / marks * 100 AS other_percentage
FROM (
    SELECT member_id AS congressperson_id, count(*) AS marks,
        count(*) FILTER (resultado = 'PRE') AS present,
        count(*) FILTER (resultado = 'AUS') AS absent,
        count(*) FILTER (resultado = 'LE') AS license_illness,
        count(*) FILTER (resultado = 'LO') AS license_official,
        count(*) FILTER (resultado = 'LP') AS license_personal,
        count(*) FILTER (resultado = 'FA') AS fault,
        count(*) FILTER (resultado = 'F') AS dead,
        count(*) FILTER (resultado IN ('LE', 'LO', 'LP')) AS license_total,
        count(*) FILTER (resultado IN ('FA', 'F')) AS other_total
    FROM marks WHERE tipo = 'asistencia' GROUP BY member_id
)
