SELECT valid_date(fecha) AS vote_date, count(*) FILTER (votos_si >= quorum) AS approved,
    count(*) FILTER (votos_si < quorum) AS rejected, count(*) FILTER (votos_si IS NULL OR quorum IS NULL) AS undecided
FROM final_votes GROUP BY ALL
