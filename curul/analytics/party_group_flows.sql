SELECT party, coalesce(new_value, grupo_parlamentario) AS group_code, count(*) AS members
FROM (SELECT hoja_vida_id, min(org_politica_nombre) AS party FROM members WHERE hoja_vida_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT member_id, grupo_parlamentario FROM current_marks WHERE grupo_parlamentario IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id ORDER BY fecha DESC, hora DESC, tipo DESC, grupo_parlamentario DESC
    )
) ON member_id = hoja_vida_id
LEFT JOIN corrections ON kind = 'group_code' AND old_value = grupo_parlamentario
GROUP BY ALL
