SELECT * FROM placements
