SELECT * FROM secondary_units
