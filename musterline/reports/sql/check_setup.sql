WITH categories AS (SELECT * FROM grp_category WHERE category_name = 'Unit Attendance Groups')
SELECT tenant_id, 'unit_without_group' AS issue, unit_id AS subject_id
FROM unit ANTI JOIN unit_groups USING (tenant_id, unit_id)
WHERE recording_days <> 0
UNION
SELECT tenant_id, 'unit_with_several_groups', unit_id
FROM unit_groups GROUP BY ALL HAVING count(*) > 1
UNION
SELECT tenant_id, 'group_with_several_units', group_id
FROM unit_groups GROUP BY ALL HAVING count(*) > 1
UNION
SELECT tenant_id, 'group_of_unrecorded_unit', group_id
FROM unit_groups JOIN unit USING (tenant_id, unit_id)
WHERE coalesce(recording_days, 0) = 0
UNION
SELECT tenant_id, 'group_without_unit', group_id
FROM grp
JOIN categories USING (tenant_id, category_id)
ANTI JOIN attendance_groups USING (tenant_id, group_id)
UNION
SELECT o.tenant_id, 'option_without_unit', option_id
FROM custom_field_option o
JOIN secondary_fields USING (tenant_id, field_id)
ANTI JOIN unit u ON u.tenant_id = o.tenant_id AND u.unit_name = o.option_value
UNION
SELECT tenant_id, 'second_category', category_id
FROM categories QUALIFY category_id > min(category_id) OVER (PARTITION BY tenant_id)
UNION
SELECT tenant_id, 'second_field', field_id
FROM secondary_fields QUALIFY field_id > min(field_id) OVER (PARTITION BY tenant_id)
UNION
SELECT tenant_id, 'second_member_status', status_id
FROM member_statuses
WHERE status_label IS NOT NULL
QUALIFY status_id > min(status_id) OVER (PARTITION BY tenant_id, status_label)
