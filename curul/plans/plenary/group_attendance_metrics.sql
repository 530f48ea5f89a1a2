SELECT parliamentary_group_id, count(*) AS tallies,
    avg(presentes / total * 100) AS present_percentage_mean, avg(ausentes / total * 100) AS absent_percentage_mean,
    avg(licencias / total * 100) AS license_percentage_mean, avg(otros / total * 100) AS other_percentage_mean
FROM group_tallies WHERE tipo = 'asistencia' AND total <> 0
GROUP BY ALL
