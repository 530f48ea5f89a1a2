WITH days AS (SELECT person, fecha, list(resultado ORDER BY hora, tipo) AS codes FROM current_marks GROUP BY ALL)
SELECT person, count(*) AS days_attended, count(*) FILTER (codes[-1] = 'AUS') AS days_left_early,
    count(*) FILTER (codes[-1] = 'AUS') / count(*) * 100 AS left_percentage,
    max(valid_date(fecha)) FILTER (codes[-1] = 'AUS') AS last_left
FROM days WHERE len(codes) >= 2 AND codes[1] = 'PRE'
GROUP BY person
