SELECT *, row_number() OVER (PARTITION BY wrong_slug ORDER BY distance, right_slug) = 1 AS best
FROM (
    SELECT corrected AS wrong_slug, slug AS right_slug, levenshtein(corrected, slug)::INT AS distance, id AS cv_id,
        uses AS marks
    FROM (SELECT corrected, count(*) AS uses FROM marks WHERE member_id IS NULL AND corrected <> '' GROUP BY ALL)
    JOIN member_ids ON abs(length(corrected) - length(slug)) <= 2
)
WHERE distance <= 2
