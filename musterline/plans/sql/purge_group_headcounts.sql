SELECT * FROM group_headcount ANTI JOIN attendance_groups USING (tenant_id, group_id)
