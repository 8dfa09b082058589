SELECT tenant_id, group_id, person_id,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS label_text,
       bool_or(status_label = 'Leader') AS is_leader
FROM membership
JOIN attendance_groups USING (tenant_id, group_id)
JOIN member_statuses USING (tenant_id, status_id)
JOIN person USING (tenant_id, person_id)
WHERE status_label IN ('Member', 'Leader')
GROUP BY ALL
