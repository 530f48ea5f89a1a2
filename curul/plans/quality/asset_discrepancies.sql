SELECT *, (registered - declared)::DECIMAL(26, 2) AS gap
FROM (
    SELECT hoja_vida_id AS cv_id, coalesce(total, 0)::DECIMAL(25, 2) AS declared, registered
    FROM (
        SELECT hoja_vida_id, max(money(inmuebles_total)) AS registered
        FROM antecedente WHERE archivo = 'data_ec' AND hoja_vida_id IN (SELECT hoja_vida_id FROM candidato) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT hoja_vida_id, sum(valor) AS total
        FROM (SELECT DISTINCT * FROM declaracion WHERE seccion = 'bien_inmueble') GROUP BY ALL
    ) USING (hoja_vida_id)
)
WHERE registered > 0 AND registered > 2 * declared
