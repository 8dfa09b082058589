SELECT * FROM meeting_totals
