WITH listed AS (SELECT fila, cells, cells[1] AS dni FROM sheet_rows WHERE libro = 'files' AND hoja = 'patches'),
patches AS (SELECT * FROM listed QUALIFY fila = max(fila) OVER (PARTITION BY valid_number(dni)))
SELECT hoja_vida_id, id_dni, coalesce(cells[2], id_nombres) AS id_nombres, coalesce(cells[3], id_sexo) AS id_sexo,
    fila IS NOT NULL AS patched
FROM candidato LEFT JOIN patches ON valid_number(dni) = valid_number(id_dni)
