WITH RECURSIVE listed AS (
    SELECT * FROM (SELECT id AS a, unnest(iniciativas_agrupadas) AS b FROM proyecto_ley)
    WHERE b IN (SELECT id FROM proyecto_ley)
),
links AS (SELECT a, b FROM listed UNION SELECT b, a FROM listed),
reached(bill_id, origin) AS (
    SELECT id, id FROM proyecto_ley WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = bill_id WHERE origin < b
)
SELECT bill_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY bill_id
