SELECT DISTINCT tenant_id, meet_date, group_id, headcount, false AS copied FROM group_headcount
UNION ALL
SELECT tenant_id, meet_date, group_id, headcount, true
FROM (SELECT DISTINCT * FROM unit_headcount)
JOIN unit_groups USING (tenant_id, unit_id)
