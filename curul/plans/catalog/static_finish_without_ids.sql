SELECT source, coalesce(new_name, source) AS table_name, owner_id, slug
FROM (
    SELECT 'candidato' AS source, hoja_vida_id AS owner_id, name_slug AS slug FROM members
    UNION ALL SELECT 'location', valid_number(ubigeo), slug(location_name) FROM locations
    UNION ALL SELECT 'declaracion', hoja_vida_id, NULL FROM member_declarations
)
LEFT JOIN dictionaries ON hoja = 'table_names' AND old_name = source
