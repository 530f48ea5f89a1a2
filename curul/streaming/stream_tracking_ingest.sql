SELECT DISTINCT proyecto_ley_id, fecha, detalle, comision, estado, s.id AS status_id,
    CASE WHEN b.id IS NULL THEN 'unknown_bill' WHEN step_date IS NULL THEN 'bad_date' ELSE 'loaded' END AS outcome
FROM steps
LEFT JOIN proyecto_ley b ON b.id = proyecto_ley_id
LEFT JOIN ids_by_slug s ON hoja = 'bill_status' AND slug = status
