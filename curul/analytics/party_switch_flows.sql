SELECT from_party, to_party, count(*) AS switches, count(DISTINCT dni) AS people, avg(days) AS mean_days
FROM (
    SELECT dni, party AS from_party, lead(party) OVER in_order AS to_party, lead(joined) OVER in_order - joined AS days
    FROM (SELECT DISTINCT dni, joined, party FROM affiliations)
    WINDOW in_order AS (PARTITION BY dni ORDER BY joined, party)
)
WHERE from_party <> to_party
GROUP BY ALL
