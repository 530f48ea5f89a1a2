WITH districts AS (SELECT valid_number(ubigeo) FROM locations WHERE location_name = 'LIMA'),
gone AS (SELECT * FROM candidato WHERE valid_number(postula_ubigeo) IN (FROM districts)),
flagged AS (
    SELECT 'location' AS name, location_name = 'LIMA' AS hit FROM locations
    UNION ALL SELECT 'candidato', valid_number(postula_ubigeo) IN (FROM districts) FROM candidato
    UNION ALL SELECT 'declaracion', hoja_vida_id IN (SELECT hoja_vida_id FROM gone) FROM declaracion
    UNION ALL SELECT 'antecedente', hoja_vida_id IN (SELECT hoja_vida_id FROM gone) FROM antecedente
    UNION ALL SELECT 'militancia', valid_number(dni) IN (SELECT valid_number(id_dni) FROM gone) FROM militancia
)
SELECT table_name, count(name) AS rows_before, count(*) FILTER (hit) AS deleted,
    count(name) - count(*) FILTER (hit) AS rows_after
FROM unnest(['location', 'candidato', 'declaracion', 'antecedente', 'militancia']) AS names(table_name)
LEFT JOIN flagged ON name = table_name
GROUP BY table_name
