WITH results AS (SELECT *, strftime(valid_date(fecha), '%Y-%m') AS month FROM acta_resultado),
votes AS (SELECT * FROM results WHERE tipo = 'votacion')
SELECT 'attendance_by_month' AS panel, month AS label, count(*)::DOUBLE AS value
FROM results WHERE tipo = 'asistencia' GROUP BY month
UNION ALL SELECT 'votes_by_month', month, count(*) FROM votes GROUP BY month
UNION ALL SELECT 'approved_by_month', month, sum((votos_si >= quorum)::INT) FROM votes GROUP BY month
UNION ALL SELECT 'rejected_by_month', month, sum((votos_si < quorum)::INT) FROM votes GROUP BY month
UNION ALL SELECT 'votes_by_president', presidente, count(*) FROM votes GROUP BY presidente
UNION ALL SELECT 'absence_by_group', grupo_parlamentario,
    coalesce(100 - 100 * sum(presentes) / nullif(sum(total), 0), 0)
FROM acta_grupo WHERE tipo = 'asistencia' GROUP BY grupo_parlamentario
