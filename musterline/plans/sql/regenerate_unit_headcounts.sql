SELECT * FROM unit_estimates
