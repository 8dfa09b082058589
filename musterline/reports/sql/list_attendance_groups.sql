SELECT * FROM unit_groups
