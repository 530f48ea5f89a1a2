SELECT b.id AS bill_id, valid_date(presentacion_fecha) AS presentation_date, group_name AS parliamentary_group,
    legislature_slug, l.id AS legislature_id, c.id AS last_committee_id, s.id AS last_status_id,
    g.id AS parliamentary_group_id
FROM bills b
LEFT JOIN ids_by_slug l ON l.hoja = 'legislature' AND l.slug = legislature_slug
LEFT JOIN ids_by_slug c ON c.hoja = 'committee' AND c.slug = committee_slug
LEFT JOIN ids_by_slug s ON s.hoja = 'bill_status' AND s.slug = status_slug
LEFT JOIN corrections ON kind = 'group_slug' AND old_value = slug(group_name)
LEFT JOIN ids_by_slug g ON g.hoja = 'parliamentary_group' AND g.slug = coalesce(new_value, slug(group_name))
