WITH ordered AS (
    SELECT person, tipo, grupo_parlamentario AS group_code, try_cast(fecha || ' ' || hora AS TIMESTAMP) AS held,
        lag(grupo_parlamentario) OVER (PARTITION BY person ORDER BY fecha, hora, tipo) AS previous
    FROM current_marks WHERE grupo_parlamentario IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (previous IS DISTINCT FROM group_code) OVER (PARTITION BY person ORDER BY held, tipo)
        AS nth
    FROM ordered
)
SELECT person, nth::INT AS spell, group_code, min(held) AS valid_from,
    lead(min(held)) OVER (PARTITION BY person ORDER BY nth) AS valid_to, count(*) AS marks
FROM spells GROUP BY person, nth, group_code
