WITH signed AS (
    SELECT *, count(*) OVER (PARTITION BY person) AS total
    FROM (SELECT DISTINCT proyecto_ley_id, person FROM signatures WHERE proyecto_ley_id IS NOT NULL AND person <> '')
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM signed a JOIN signed b USING (proyecto_ley_id)
WHERE a.person < b.person
GROUP BY a.person, b.person, a.total, b.total HAVING count(*) >= 3
