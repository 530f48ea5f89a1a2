WITH judgments AS (SELECT hoja_vida_id AS id, tipo FROM antecedente WHERE archivo = 'sentencias'),
pairs AS (
    SELECT postula_distrito AS district, org_politica_nombre AS party, money(deuda_sunat) AS debt, papeletas_sat,
        licencia_conducir AS licence,
        (SELECT count(*) FROM judgments j WHERE id = m.hoja_vida_id AND j.tipo = 'Penal') AS penal,
        (SELECT count(*) FROM judgments j WHERE id = m.hoja_vida_id AND j.tipo = 'Civil') AS civil,
        coalesce(sancion_servir_registro NOT IN ('', 'No registra'), false) AS sanctioned
    FROM members_with_office m JOIN antecedente a ON a.hoja_vida_id = m.hoja_vida_id AND archivo = 'data_ec'
    WHERE office LIKE '%CONGRESISTA%' AND postula_distrito IS NOT NULL
        AND posicion BETWEEN 1 AND if(postula_distrito = 'LIMA', 5, 2)
)
SELECT district, party, sum(penal)::BIGINT AS penal, sum(civil)::BIGINT AS civil, sum(debt)::DECIMAL(22, 2) AS tax_debt,
    sum(papeletas_sat)::BIGINT AS tickets, count(*) FILTER (sanctioned) AS sanctions,
    string_agg(licence, ',' ORDER BY licence) AS licences
FROM pairs
WHERE sanctioned OR penal > 0 OR civil > 0 OR debt > 0 OR papeletas_sat > 0
    OR regexp_matches(licence, 'retenida|inhabilita|cancelada|suspendida')
GROUP BY district, party
