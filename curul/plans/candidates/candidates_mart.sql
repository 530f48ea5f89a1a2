SELECT hoja_vida_id AS cv_id, fuente, valid_number(id_dni) AS id_dni, valid_number(postula_ubigeo) AS ubigeo,
    org_politica_nombre AS party, office AS position_postulation,
    CASE WHEN office LIKE '%PARLAMENTO%' THEN 'REPRESENTANTE ANTE EL PARLAMENTO ANDINO'
        WHEN office LIKE '%CONGRESISTA%' THEN 'CONGRESISTA DE LA REPÚBLICA' END AS position_elected
FROM members_with_office
