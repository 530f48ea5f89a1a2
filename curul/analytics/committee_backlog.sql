WITH month_ends AS (
    SELECT last_day(begins::DATE) AS month_end
    FROM generate_series(DATE '2021-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months(begins)
),
standing AS (
    SELECT * FROM steps JOIN month_ends ON step_date <= month_end WHERE proyecto_ley_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY proyecto_ley_id, month_end
        ORDER BY step_date DESC, recibido DESC, estado DESC NULLS LAST, comision DESC NULLS LAST
    )
),
waits AS (
    SELECT DISTINCT proyecto_ley_id, month_end, step_date, slug(piece) AS committee_slug
    FROM (SELECT *, unnest(string_split(comision, ';')) AS piece FROM standing WHERE status = 'en-comision')
)
SELECT committee_slug, month_end, count(*) AS waiting, max(month_end - step_date)::INT AS oldest_days
FROM waits WHERE committee_slug <> ''
GROUP BY committee_slug, month_end
