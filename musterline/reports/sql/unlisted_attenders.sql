SELECT tenant_id, person_id, group_id, count(*) AS days_present, max(meet_date) AS last_present,
       count(unit_id) > 0 AS eligible
FROM attendance_group_marks
ANTI JOIN membership USING (tenant_id, person_id, group_id)
LEFT JOIN eligible_people USING (tenant_id, person_id)
WHERE present = 1
GROUP BY ALL
