WITH keys AS (
    SELECT 'candidate_dni' AS name, valid_number(id_dni)::TEXT AS value FROM candidato
    UNION ALL SELECT 'bill_id', id FROM proyecto_ley
    UNION ALL SELECT 'location_ubigeo', valid_number(ubigeo)::TEXT FROM locations
    UNION ALL SELECT 'candidate_cv', hoja_vida_id::TEXT FROM candidato
    UNION ALL SELECT 'plenary_date', fecha FROM plenos
    UNION ALL SELECT 'roll_call', tipo || chr(1) || fecha || chr(1) || hora FROM acta_resultado
),
copies AS (SELECT *, row_number() OVER (PARTITION BY name, value) AS nth FROM keys),
checks(check_name, is_primary) AS (VALUES
    ('candidate_dni', true), ('bill_id', true), ('location_ubigeo', true),
    ('candidate_cv', false), ('plenary_date', false), ('roll_call', false)
)
SELECT check_name, count(name) AS row_count, count(name) - count(value) AS null_rows,
    count(value) FILTER (nth = 2) AS repeated_keys, count(value) FILTER (nth > 1) AS surplus_rows,
    count(name) FILTER (if(value IS NULL, is_primary, nth > 1)) AS violations
FROM checks LEFT JOIN copies ON name = check_name
GROUP BY check_name
