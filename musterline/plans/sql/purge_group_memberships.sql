SELECT * FROM membership ANTI JOIN attendance_groups USING (tenant_id, group_id)
