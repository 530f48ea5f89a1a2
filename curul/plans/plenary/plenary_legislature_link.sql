SELECT filename, valid_date(fecha) AS session_date, slug(legislatura) AS legislature_slug,
    if(periodo_parlamentario = 'Congreso de la República - Periodo Parlamentario 2021 - 2026', id, NULL)
        AS legislature_id
FROM plenos
LEFT JOIN (
    SELECT regexp_replace(slug, '[0-6-]+$', '') AS yearless, min(id) AS id
    FROM ids_by_slug WHERE hoja = 'legislature' GROUP BY ALL
) ON yearless = slug(legislatura)
