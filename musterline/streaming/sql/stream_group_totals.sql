SELECT tenant_id, meet_date, group_id,
       count(*) FILTER (present = 1) AS total_present,
       count(*) FILTER (present = 0) AS total_absent,
       count(*) FILTER (present IS NULL) AS total_undecided,
       count(checkin_id) FILTER (present = 1) AS checked_in,
       max(marked_at) AS last_marked_at
FROM attendance_group_marks
GROUP BY ALL
