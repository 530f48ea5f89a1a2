WITH covered AS (
    SELECT DISTINCT dni, party, unnest(range(joined, valid_date(ended), INTERVAL 1 DAY))::DATE AS covered_day
    FROM affiliations WHERE valid_date(ended) > joined
)
SELECT dni, a.party AS party_a, b.party AS party_b, count(*) AS days, min(covered_day) AS first_day,
    max(covered_day) AS last_day
FROM covered a JOIN covered b USING (dni, covered_day)
WHERE a.party < b.party
GROUP BY ALL
