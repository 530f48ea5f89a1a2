SELECT proponente, year(valid_date(presentacion_fecha))::INT AS year, count(*) AS presented,
    count(*) FILTER (stage >= 1) AS referred, count(*) FILTER (stage >= 2) AS reported,
    count(*) FILTER (stage >= 3) AS debated, count(*) FILTER (stage >= 4) AS approved,
    count(*) FILTER (stage >= 5) AS published
FROM proyecto_ley
LEFT JOIN (
    SELECT proyecto_ley_id AS id,
        max(list_position(['en-comision', 'dictamen', 'en-debate', 'aprobado', 'publicado'], status)) AS stage
    FROM steps GROUP BY ALL
) USING (id)
GROUP BY ALL
