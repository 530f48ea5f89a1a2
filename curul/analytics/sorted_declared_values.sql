SELECT seccion, tipo, list(valor ORDER BY valor) AS amounts
FROM (SELECT DISTINCT * FROM declaracion)
WHERE seccion IN ('ingreso', 'bien_mueble', 'bien_inmueble') AND valor IS NOT NULL
GROUP BY ALL
