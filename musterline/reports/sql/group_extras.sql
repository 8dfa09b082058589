SELECT * FROM meeting_extras
