SELECT 'congressperson' AS entity, hoja_vida_id::TEXT AS entity_id, name_slug AS slug, 0 AS counts FROM members
UNION SELECT hoja, cells[1], cells[2], 0 FROM sheet_rows WHERE libro = 'main' AND hoja = 'parliamentary_group'
UNION SELECT 'location', ubigeo, slug(location_name), 0 FROM locations
