WITH gaps AS (
    SELECT *, recibido > lag(recibido) OVER (PARTITION BY proyecto_ley_id ORDER BY recibido) + INTERVAL 168 HOUR
        AS breaks
    FROM steps WHERE proyecto_ley_id IS NOT NULL
),
bursts AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY proyecto_ley_id ORDER BY recibido) AS burst FROM gaps)
SELECT proyecto_ley_id AS bill_id, min(recibido) AS started, max(recibido) AS ended, count(*) AS updates,
    count(*) FILTER (status = 'publicado') > 0 AS became_law
FROM bursts GROUP BY proyecto_ley_id, burst
