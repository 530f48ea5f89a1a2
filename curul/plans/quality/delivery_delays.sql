SELECT table_name, if(recorded IS NULL, NULL, fecha[:7]) AS month, count(*) AS row_count,
    count(*) FILTER (delivered < recorded) AS early_rows, count(*) FILTER (delivered - recorded > 1) AS late_rows,
    max(delivered - recorded)::INT AS max_days, max(delivered) AS last_delivered
FROM (
    SELECT table_name, fecha, valid_date(fecha) AS recorded, recibido::DATE AS delivered
    FROM (
        SELECT 'seguimiento' AS table_name, fecha, recibido FROM seguimiento
        UNION ALL SELECT 'acta_resultado', fecha, recibido FROM acta_resultado
        UNION ALL SELECT 'acta_grupo', fecha, recibido FROM acta_grupo
        UNION ALL SELECT 'acta_congresista', fecha, recibido FROM acta_congresista
    )
)
GROUP BY ALL
