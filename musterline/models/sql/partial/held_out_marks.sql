SELECT tenant_id, meet_date, person_id, group_id, present
FROM attendance_group_marks
WHERE present IS NOT NULL AND meet_date >= '2026-03-01'
