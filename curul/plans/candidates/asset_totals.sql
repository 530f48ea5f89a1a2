WITH totals AS (
    SELECT hoja_vida_id AS cv_id,
        if(count(*) FILTER (seccion = 'bien_inmueble') = 0, 0, sum(valor) FILTER (seccion = 'bien_inmueble')) AS fixed,
        if(count(*) FILTER (seccion = 'bien_mueble') = 0, 0, sum(valor) FILTER (seccion = 'bien_mueble')) AS movable
    FROM (SELECT DISTINCT hoja_vida_id FROM candidato WHERE hoja_vida_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT * FROM declaracion) USING (hoja_vida_id)
    GROUP BY hoja_vida_id
)
SELECT cv_id, try_cast(fixed AS DECIMAL(12, 2)) AS immovables_value,
    try_cast(movable AS DECIMAL(12, 2)) AS movables_value,
    coalesce(greatest(abs(fixed), abs(movable)) >= 10000000000, false) AS overflow
FROM totals
