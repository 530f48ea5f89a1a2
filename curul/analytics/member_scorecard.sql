WITH marked AS (
    SELECT member_id AS cv_id, count(*) FILTER (tipo = 'asistencia') AS checks,
        count(*) FILTER (tipo = 'asistencia' AND resultado = 'PRE') AS present,
        count(*) FILTER (tipo = 'votacion' AND resultado IN ('SI', 'NO', 'ABST')) AS ballots
    FROM current_marks GROUP BY ALL
),
signed AS (
    SELECT member_id AS cv_id, count(DISTINCT proyecto_ley_id) AS bills_signed,
        count(DISTINCT proyecto_ley_id) FILTER (firmante_tipo = 'AUTOR') AS bills_authored,
        count(DISTINCT law) FILTER (firmante_tipo = 'AUTOR') AS laws
    FROM signatures
    LEFT JOIN (SELECT DISTINCT proyecto_ley_id AS law FROM steps WHERE status = 'publicado') ON law = proyecto_ley_id
    GROUP BY ALL
)
SELECT cv_id, coalesce(m.checks, 0) AS checks, present / nullif(m.checks, 0) * 100 AS present_percentage,
    coalesce(m.ballots, 0) AS ballots, coalesce(s.bills_signed, 0) AS bills_signed,
    coalesce(s.bills_authored, 0) AS bills_authored, coalesce(s.laws, 0) AS laws
FROM (SELECT DISTINCT hoja_vida_id AS cv_id FROM members WHERE hoja_vida_id IS NOT NULL)
LEFT JOIN marked m USING (cv_id)
LEFT JOIN signed s USING (cv_id)
