SELECT 'title' AS source, titulo AS raw_value, slug(titulo) AS slug, count(*) AS uses FROM proyecto_ley GROUP BY titulo
UNION ALL
SELECT 'person', congresista, person, count(*)
FROM (SELECT congresista, person FROM marks UNION ALL SELECT congresista, person FROM signatures)
GROUP BY congresista, person
