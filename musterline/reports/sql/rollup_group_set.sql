SELECT tenant_id, group_id,
       (tenant_id, group_id) IN (SELECT (tenant_id, group_id) FROM attendance_groups)
           AS is_attendance_group,
       coalesce(recording_days = 1 AND is_archived = 0, false) AS is_sunday_group
FROM grp
JOIN rollup_groups USING (tenant_id, group_id)
