SELECT fila, valid_number(l.ubigeo) AS ubigeo, location_name, slug(location_name) AS location_slug,
    valid_number(l.seats) AS seats, count_seats
FROM locations l
LEFT JOIN (
    SELECT valid_number(postula_ubigeo) AS district, count(hoja_vida_id) AS count_seats FROM members GROUP BY ALL
) ON district = valid_number(l.ubigeo)
