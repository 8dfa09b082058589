SELECT * FROM placements
UNION ALL
SELECT tenant_id, person_id, group_id, status_label, created_at
FROM (SELECT DISTINCT * FROM membership)
ANTI JOIN attendance_groups USING (tenant_id, group_id)
LEFT JOIN member_statuses USING (tenant_id, status_id)
