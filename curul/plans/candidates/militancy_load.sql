WITH readable AS (
    SELECT * REPLACE (valid_number(dni) AS dni) FROM militancia m WHERE m.dni IS NULL OR valid_number(m.dni) IS NOT NULL
)
SELECT * FROM (
    SELECT DISTINCT * FROM readable WHERE registro = 'afiliacion'
    UNION ALL SELECT * FROM readable WHERE registro = 'proceso_electoral'
)
WHERE (dni NOT IN (SELECT valid_number(id_dni) FROM members WHERE valid_number(id_dni) IS NOT NULL)) IS NOT TRUE
