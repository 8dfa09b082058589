SELECT * FROM backported_marks
