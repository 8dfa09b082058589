SELECT tenant_id, status_label, count(*) AS marks, sum(present)::BIGINT AS present_marks,
       sum(present) / count(*) AS attendance_rate
FROM attendance_group_marks
LEFT JOIN latest_memberships USING (tenant_id, person_id, group_id)
WHERE present IS NOT NULL
GROUP BY ALL
