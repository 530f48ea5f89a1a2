SELECT id AS bill_id, nullif(committee_slug, '') AS actual
FROM bills WHERE valid_date(presentacion_fecha) >= '2025-01-01'
