SELECT * FROM unit_totals
