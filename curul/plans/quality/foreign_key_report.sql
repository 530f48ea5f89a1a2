WITH children AS (
    SELECT 'declaracion' AS name, hoja_vida_id::TEXT AS value FROM declaracion
    UNION ALL SELECT 'antecedente', hoja_vida_id::TEXT FROM antecedente
    UNION ALL SELECT 'militancia', valid_number(dni)::TEXT FROM militancia
    UNION ALL SELECT 'candidato', valid_number(postula_ubigeo)::TEXT FROM candidato
    UNION ALL SELECT 'seguimiento', proyecto_ley_id FROM seguimiento
    UNION ALL SELECT 'firmante', proyecto_ley_id FROM firmante
    UNION ALL SELECT 'acta_resultado', fecha FROM acta_resultado
    UNION ALL SELECT 'acta_grupo', tipo || chr(1) || fecha || chr(1) || hora FROM acta_grupo
    UNION ALL SELECT 'acta_congresista', tipo || chr(1) || fecha || chr(1) || hora FROM acta_congresista
),
parents AS (
    SELECT 'cv' AS kind, hoja_vida_id::TEXT AS present FROM candidato
    UNION SELECT 'dni', valid_number(id_dni)::TEXT FROM candidato
    UNION SELECT 'district', valid_number(ubigeo)::TEXT FROM locations
    UNION SELECT 'bill', id FROM proyecto_ley
    UNION SELECT 'day', fecha FROM plenos
    UNION SELECT 'roll call', tipo || chr(1) || fecha || chr(1) || hora FROM acta_resultado
),
relations(child_table, parent_table, kind) AS (VALUES
    ('declaracion', 'candidato', 'cv'), ('antecedente', 'candidato', 'cv'), ('militancia', 'candidato', 'dni'),
    ('candidato', 'location', 'district'), ('seguimiento', 'proyecto_ley', 'bill'),
        ('firmante', 'proyecto_ley', 'bill'),
    ('acta_resultado', 'plenos', 'day'), ('acta_grupo', 'acta_resultado', 'roll call'),
    ('acta_congresista', 'acta_resultado', 'roll call')
)
SELECT child_table, parent_table, count(value) AS checked, count(value) FILTER (present IS NULL) AS violations,
    count(DISTINCT value) FILTER (present IS NULL) AS missing_keys
FROM relations r LEFT JOIN children ON name = child_table LEFT JOIN parents p ON p.kind = r.kind AND present = value
GROUP BY child_table, parent_table
