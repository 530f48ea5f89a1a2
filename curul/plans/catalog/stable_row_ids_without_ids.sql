SELECT *, row_number() OVER (
    PARTITION BY congresista, fecha, hora, tipo, grupo_parlamentario, resultado, recibido
) AS copy_number
FROM acta_congresista
