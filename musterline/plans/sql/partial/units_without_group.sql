SELECT tenant_id, unit_id, unit_name || ' Attendance' AS group_name, recording_days
FROM unit
ANTI JOIN unit_groups USING (tenant_id, unit_id)
WHERE recording_days <> 0
