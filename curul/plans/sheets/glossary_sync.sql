WITH loaded AS (SELECT * FROM judged_rows WHERE libro = 'glossary' AND outcome = 'loaded'),
topics AS (SELECT try_cast(cells[1] AS INT) AS id, min(cells[2]) AS topic FROM loaded
    WHERE hoja = 'glossary_topic' GROUP BY ALL)
SELECT fila, try_cast(cells[1] AS INT) AS term_id, cells[2] AS term, cells[3] AS definition,
    try_cast(cells[4] AS INT) AS topic_id, topic, try_cast(cells[5] AS DATE) AS revised_on
FROM loaded LEFT JOIN topics ON id = try_cast(cells[4] AS INT)
WHERE hoja = 'glossary'
