SELECT * FROM sheet_columns
