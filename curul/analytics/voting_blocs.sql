WITH RECURSIVE links AS (SELECT person AS a, peer AS b FROM voter_pairs WHERE 10 * agreed >= 9 * shared),
reached(person, origin) AS (
    SELECT DISTINCT person, person FROM ballots
    UNION SELECT b, origin FROM reached JOIN links ON a = person WHERE origin < b
)
SELECT person, min(origin) AS bloc, count(*) OVER (PARTITION BY min(origin)) AS bloc_size,
    (SELECT count(*) FROM links WHERE a = person) AS allies
FROM reached GROUP BY person
