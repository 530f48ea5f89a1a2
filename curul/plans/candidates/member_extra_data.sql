WITH ids AS (
    SELECT hoja_vida_id, max(if(org_politica_nombre IN (
        SELECT cells[1] FROM sheet_rows WHERE libro = 'files' AND hoja = 'vacancy_parties'
    ), 1, 0)) AS vacancy
    FROM members WHERE hoja_vida_id IS NOT NULL GROUP BY hoja_vida_id
)
SELECT hoja_vida_id AS cv_id, vacancy,
    max(if(archivo = 'experiencia' AND experiencia_publica = 1, 1, 0)) AS experience_public,
    max(if(archivo = 'experiencia' AND experiencia_privada = 1, 1, 0)) AS experience_private,
    count(*) FILTER (archivo = 'sentencias' AND tipo = 'Penal') AS penal_count,
    count(*) FILTER (archivo = 'sentencias' AND tipo = 'Civil') AS civil_count
FROM ids LEFT JOIN antecedente USING (hoja_vida_id)
GROUP BY ALL
