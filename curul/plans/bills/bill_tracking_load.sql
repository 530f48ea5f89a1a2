SELECT proyecto_ley_id AS bill_id, step_date, committee, committee_slug, c.id AS committee_id, status AS status_slug,
    s.id AS status_id
FROM committee_steps
LEFT JOIN ids_by_slug c ON c.hoja = 'committee' AND c.slug = committee_slug
LEFT JOIN ids_by_slug s ON s.hoja = 'bill_status' AND s.slug = status
