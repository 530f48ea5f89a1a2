SELECT name_slug AS slug, list_sort(list(DISTINCT hoja_vida_id)) AS cv_ids, min(hoja_vida_id) AS chosen_id,
    count(DISTINCT valid_number(id_dni)) AS identity_numbers
FROM candidates WHERE hoja_vida_id IS NOT NULL
GROUP BY name_slug HAVING count(DISTINCT hoja_vida_id) > 1
