WITH wrong AS (
    SELECT corrected AS wrong_slug, count(*) AS uses, list_distinct(regexp_extract_all(corrected, '[^-]+')) AS said
    FROM signatures WHERE member_id IS NULL GROUP BY corrected
),
known AS (SELECT slug AS right_slug, id, list_distinct(regexp_extract_all(slug, '[^-]+')) AS meant FROM member_ids)
SELECT wrong_slug, right_slug, [word FOR word IN meant IF NOT list_contains(said, word)][1] AS missing_word,
    id AS cv_id, uses AS signatures, count(*) OVER (PARTITION BY wrong_slug) AS options
FROM wrong JOIN known ON len(said) >= 3 AND len(meant) <= len(said) + 1 AND list_has_all(meant, said)
