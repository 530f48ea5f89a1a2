"""Load manually maintained workbooks into typed tables, as configured by each workbook's settings sheets."""
