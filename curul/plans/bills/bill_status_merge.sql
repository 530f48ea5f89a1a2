WITH latest AS (
    SELECT * FROM steps WHERE proyecto_ley_id IS NOT NULL AND step_date IS NOT NULL AND estado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY proyecto_ley_id ORDER BY step_date DESC, recibido DESC, status DESC) = 1
)
SELECT coalesce(id, proyecto_ley_id) AS bill_id, coalesce(status, b.status_slug) AS status_slug,
    step_date AS status_date,
    CASE WHEN id IS NULL THEN 'inserted'
        WHEN status IS NOT NULL AND status IS DISTINCT FROM b.status_slug THEN 'updated'
        ELSE 'kept' END AS action
FROM bills b FULL JOIN latest ON id = proyecto_ley_id
