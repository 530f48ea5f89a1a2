SELECT id AS bill_id, EXISTS (FROM steps WHERE proyecto_ley_id = id AND status = 'publicado') AS became_law
FROM bills WHERE valid_date(presentacion_fecha) >= '2025-01-01'
