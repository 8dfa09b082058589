SELECT * FROM implied_units
