SELECT *, coalesce(absence_percentage, 0) AS shown_percentage
FROM (
    SELECT grupo_parlamentario AS group_code, min(grupo_parlamentario_descripcion) AS description,
        100 - 100 * sum(presentes) / nullif(sum(total), 0) AS absence_percentage
    FROM acta_grupo WHERE tipo = 'asistencia' GROUP BY grupo_parlamentario
)
