WITH entries AS (
    SELECT * FROM steps WHERE proyecto_ley_id IS NOT NULL AND estado IS NOT NULL AND step_date IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY proyecto_ley_id ORDER BY step_date, recibido, status)
),
moved AS (
    SELECT proyecto_ley_id, status AS from_status, lead(status) OVER in_order AS to_status,
        lead(step_date) OVER in_order - step_date AS days
    FROM entries WINDOW in_order AS (PARTITION BY proyecto_ley_id ORDER BY step_date, recibido, status)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT proyecto_ley_id) AS bills, avg(days) AS mean_days,
    median(days) AS median_days, max(days)::INT AS max_days
FROM moved WHERE to_status IS NOT NULL
GROUP BY ALL
