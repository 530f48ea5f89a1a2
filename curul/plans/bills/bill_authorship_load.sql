SELECT proyecto_ley_id AS bill_id, corrected AS congressperson_slug, member_id AS congressperson_id,
    firmante_tipo AS authorship_type
FROM signatures
