SELECT group_code, year(valid_date(fecha))::INT AS year, count(*) AS votes, avg(unity) AS cohesion,
    count(*) FILTER (unity = 1) AS unanimous
FROM (
    SELECT grupo_parlamentario AS group_code, fecha, hora, abs(sum(if(resultado = 'SI', 1, -1))) / count(*) AS unity
    FROM ballots WHERE resultado <> 'ABST' AND grupo_parlamentario IS NOT NULL
    GROUP BY grupo_parlamentario, fecha, hora HAVING count(*) >= 2
)
GROUP BY ALL
