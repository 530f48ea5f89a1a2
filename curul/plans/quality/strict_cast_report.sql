WITH texts AS (
    SELECT 'candidato' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM candidato) ON COLUMNS(*))
    UNION ALL SELECT 'antecedente', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM antecedente) ON COLUMNS(*))
    UNION ALL SELECT 'militancia', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM militancia) ON COLUMNS(*))
    UNION ALL SELECT 'proyecto_ley', 'presentacion_fecha', presentacion_fecha FROM proyecto_ley
    UNION ALL SELECT 'seguimiento', 'fecha', fecha FROM seguimiento
    UNION ALL SELECT 'plenos', 'fecha', fecha FROM plenos
    UNION ALL SELECT 'acta_resultado', 'fecha', fecha FROM acta_resultado
    UNION ALL SELECT 'acta_resultado', 'hora', hora FROM acta_resultado
),
rules(table_name, column_name, rule, longest) AS (VALUES
    ('candidato', 'id_dni', 'number', NULL), ('candidato', 'postula_ubigeo', 'number', NULL),
    ('candidato', 'posicion', 'smallint', NULL), ('candidato', 'postula_anio', 'smallint', NULL),
    ('candidato', 'id_ce', 'length', 1), ('candidato', 'id_sexo', 'length', 1),
    ('candidato', 'nacimiento_fecha', 'length', 10), ('candidato', 'postula_distrito', 'length', 48),
    ('candidato', 'cargo_nombre', 'length', 64), ('candidato', 'org_politica_nombre', 'length', 46),
    ('candidato', 'expediente_estado', 'length', 12),
    ('antecedente', 'procesos', 'smallint', NULL), ('antecedente', 'papeletas_sat', 'smallint', NULL),
    ('antecedente', 'delito', 'length', 64), ('antecedente', 'fallo', 'length', 96),
    ('militancia', 'dni', 'number', NULL), ('militancia', 'org_politica', 'length', 75),
    ('militancia', 'afiliacion_inicio', 'length', 10), ('militancia', 'afiliacion_cancelacion', 'length', 10),
    ('proyecto_ley', 'presentacion_fecha', 'date', NULL), ('seguimiento', 'fecha', 'date', NULL),
    ('plenos', 'fecha', 'date', NULL), ('acta_resultado', 'fecha', 'date', NULL),
        ('acta_resultado', 'hora', 'time', NULL)
)
SELECT r.table_name, column_name, rule, count(value) AS checked, count(value) FILTER (CASE rule
    WHEN 'number' THEN valid_number(value) IS NULL
    WHEN 'smallint' THEN try_cast(value AS SMALLINT) IS NULL
    WHEN 'date' THEN valid_date(value) IS NULL
    WHEN 'time' THEN valid_time(value) IS NULL
    ELSE length(value) > longest END) AS violations
FROM rules r LEFT JOIN texts t ON t.table_name = r.table_name AND t.name = column_name
GROUP BY r.table_name, column_name, rule
