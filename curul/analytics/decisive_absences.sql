SELECT fecha, hora, votos_si, quorum, sum(away)::BIGINT AS absent_supporters
FROM final_votes
JOIN (
    SELECT fecha, hora, count(*) FILTER (resultado = 'AUS') AS away
    FROM current_marks WHERE tipo = 'votacion' AND grupo_parlamentario IS NOT NULL
    GROUP BY fecha, hora, grupo_parlamentario
    HAVING count(*) FILTER (resultado = 'SI') > count(*) FILTER (resultado IN ('NO', 'ABST'))
) USING (fecha, hora)
WHERE votos_si < quorum
GROUP BY ALL HAVING votos_si + sum(away) >= quorum
