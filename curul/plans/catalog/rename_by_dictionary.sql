WITH targets AS (
    SELECT table_name AS old_table, column_name AS old_column, coalesce(t.new_name, table_name) AS new_table,
        coalesce(c.new_name, column_name) AS target
    FROM information_schema.columns
    LEFT JOIN dictionaries t ON t.hoja = 'table_names' AND t.old_name = table_name
    LEFT JOIN dictionaries c ON c.hoja = 'column_names' AND c.old_name = column_name
    WHERE table_name IN (
        'candidato', 'declaracion', 'antecedente', 'militancia', 'proyecto_ley', 'seguimiento', 'firmante', 'plenos',
        'acta_resultado', 'acta_grupo', 'acta_congresista'
    )
),
conflicts AS (SELECT *, count(*) OVER (PARTITION BY old_table, target) > 1 AS clashes FROM targets),
named AS (SELECT *, if(bool_or(clashes) OVER (PARTITION BY old_table), old_column, target) AS new_column FROM conflicts)
SELECT old_table, old_column, new_table, new_column, new_column <> old_column AS renamed, clashes AS conflict,
    row_number() OVER (ORDER BY old_table, old_column)::INT AS place
FROM named
