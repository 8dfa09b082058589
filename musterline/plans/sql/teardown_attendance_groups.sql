WITH of_groups AS (
    SELECT tenant_id, 'attendance' AS table_name, group_id FROM attendance
    UNION ALL SELECT tenant_id, 'group_headcount', group_id FROM group_headcount
    UNION ALL SELECT tenant_id, 'membership', group_id FROM membership
    UNION ALL SELECT tenant_id, 'grp', group_id FROM grp
),
of_fields AS (
    SELECT tenant_id, 'custom_field' AS table_name, field_id FROM custom_field
    UNION ALL SELECT tenant_id, 'custom_field_option', field_id FROM custom_field_option
    UNION ALL SELECT tenant_id, 'custom_field_value', field_id FROM custom_field_value
),
still_used AS (
    SELECT DISTINCT tenant_id, category_id
    FROM grp ANTI JOIN attendance_groups USING (tenant_id, group_id)
),
judged AS (
    SELECT tenant_id, table_name, g.group_id IS NOT NULL AS goes
    FROM of_groups LEFT JOIN attendance_groups g USING (tenant_id, group_id)
    UNION ALL
    SELECT tenant_id, table_name, f.field_id IS NOT NULL
    FROM of_fields LEFT JOIN secondary_fields f USING (tenant_id, field_id)
    UNION ALL
    SELECT tenant_id, 'grp_category',
           category_name IS NOT DISTINCT FROM 'Unit Attendance Groups' AND u.category_id IS NULL
    FROM grp_category LEFT JOIN still_used u USING (tenant_id, category_id)
)
SELECT tenant_id, table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (NOT goes) AS rows_kept
FROM judged
GROUP BY ALL
