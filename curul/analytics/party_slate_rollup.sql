WITH profiles AS (
    SELECT min(org_politica_nombre) AS party, min(postula_distrito) AS district, bool_or(id_sexo = 'F') AS woman,
        hoja_vida_id IN (SELECT hoja_vida_id FROM antecedente WHERE archivo = 'electos') AS won,
        hoja_vida_id IN (SELECT hoja_vida_id FROM antecedente WHERE archivo = 'sentencias') AS judged,
        (SELECT max(valor) FROM declaracion d WHERE d.hoja_vida_id = c.hoja_vida_id AND seccion = 'ingreso') AS income
    FROM candidato c WHERE hoja_vida_id IS NOT NULL GROUP BY hoja_vida_id
)
SELECT CASE grouping(party, district) WHEN 0 THEN 'district' WHEN 1 THEN 'party' ELSE 'all' END AS level, party,
    district,
    count(*) AS candidates, count(*) FILTER (woman) AS women, count(*) FILTER (won) AS elected,
    count(*) FILTER (judged) AS with_judgment, median(income::DECIMAL(18, 3))::DOUBLE AS median_income
FROM profiles GROUP BY ROLLUP (party, district)
