SELECT fila, cells[1] AS seat_id, cells[2] AS committee_id, cells[3] AS parliamentary_group_id,
    cells[4] AS legislature_id, cells[5] AS seats, cells[6] AS start_date, cells[7] AS remark
FROM sheet_rows WHERE libro = 'main' AND hoja = 'committee_seat'
