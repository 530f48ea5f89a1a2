SELECT group_code, year, count(*) AS marks, count(DISTINCT person) AS people
FROM (SELECT grupo_parlamentario AS group_code, year(valid_date(fecha)) AS year, person FROM marks)
WHERE group_code IS NOT NULL AND year IS NOT NULL AND person <> ''
GROUP BY ROLLUP (group_code, year)
