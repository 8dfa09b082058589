SELECT * FROM day_extras
