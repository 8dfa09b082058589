SELECT * FROM person_days
