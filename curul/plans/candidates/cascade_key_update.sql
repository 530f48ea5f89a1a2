WITH changes AS (
    SELECT a.hoja_vida_id AS old_id, min(b.hoja_vida_id) AS new_id
    FROM candidato a JOIN candidato b ON valid_number(a.id_dni) = valid_number(b.id_dni)
    GROUP BY ALL
)
SELECT table_name, old_id, new_id, count(*) AS rows_updated
FROM (
    SELECT 'candidato' AS table_name, hoja_vida_id FROM candidato
    UNION ALL SELECT 'declaracion', hoja_vida_id FROM declaracion
    UNION ALL SELECT 'antecedente', hoja_vida_id FROM antecedente
)
JOIN changes ON old_id = hoja_vida_id
WHERE old_id <> new_id
GROUP BY ALL
