WITH mentioned AS (
    SELECT unnest(list_distinct([slug(piece) FOR piece IN string_split(etiquetas, ';')])) AS tag
    FROM acta_resultado WHERE tipo = 'votacion'
)
SELECT tag, count(*) AS mentions, sum(count(*)) OVER ()::BIGINT AS total_mentions
FROM mentioned WHERE tag <> ''
GROUP BY tag
QUALIFY 200 * mentions >= total_mentions
