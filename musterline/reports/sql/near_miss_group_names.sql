SELECT * FROM near_misses
