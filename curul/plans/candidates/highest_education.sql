SELECT *, CASE 1
    WHEN has_postgraduate THEN 'Postgrado'
    WHEN has_university THEN 'Superior - Universitaria'
    WHEN has_nonuniversity THEN 'Superior - No Universitaria'
    WHEN has_technical THEN 'Superior - Técnica'
    WHEN has_secondary THEN 'Secundaria'
    WHEN has_primary THEN 'Primaria'
    ELSE 'No Registra' END AS highest_level
FROM (
    SELECT c.hoja_vida_id AS cv_id,
        max(if(tipo = 'BASICA_PRIMARIA', 1, 0)) AS has_primary,
        max(if(tipo = 'BASICA_SECUNDARIA', 1, 0)) AS has_secondary,
        max(if(tipo = 'TECNICA', 1, 0)) AS has_technical,
        max(if(tipo = 'NO_UNIVERSITARIA', 1, 0)) AS has_nonuniversity,
        max(if(tipo = 'UNIVERSITARIA', 1, 0)) AS has_university,
        max(if(tipo = 'POSTGRADO', 1, 0)) AS has_postgraduate
    FROM candidato c LEFT JOIN declaracion d ON d.hoja_vida_id = c.hoja_vida_id AND seccion = 'educacion' AND concluyo
    WHERE c.hoja_vida_id IS NOT NULL
    GROUP BY ALL
)
