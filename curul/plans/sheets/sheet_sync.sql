SELECT hoja, fila, cells, outcome FROM judged_rows WHERE libro = 'main'
