SELECT * FROM (SELECT id AS bill_id, unnest(iniciativas_agrupadas) AS grouped_initiative FROM proyecto_ley)
WHERE grouped_initiative IS NULL OR grouped_initiative IN (SELECT id FROM proyecto_ley)
