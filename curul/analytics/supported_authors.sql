SELECT person, coalesce(list(author) FILTER (author IS NOT NULL), []) AS authors
FROM (
    SELECT DISTINCT a.person, a.proyecto_ley_id, b.person AS author
    FROM signatures a
    LEFT JOIN (FROM signatures WHERE firmante_tipo = 'AUTOR' AND person <> '') b
        ON b.proyecto_ley_id = a.proyecto_ley_id AND b.person <> a.person
        AND a.firmante_tipo IN ('COAUTOR', 'ADHERENTE')
    WHERE a.proyecto_ley_id IS NOT NULL AND a.person <> ''
)
GROUP BY person
