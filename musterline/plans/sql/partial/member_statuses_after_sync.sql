WITH copied AS (
    SELECT tenant_id, status_label, sort_rank, is_default, false AS is_new FROM member_statuses
    UNION ALL
    SELECT tenant_id, status_label, sort_rank, is_default, true
    FROM person_statuses
    ANTI JOIN member_statuses USING (tenant_id, status_label)
    WHERE require_unit = 1
)
SELECT * FROM copied
UNION ALL
SELECT tenant_id, 'Other Unit', max(sort_rank) + 1, 0, true
FROM (SELECT DISTINCT tenant_id FROM status_option)
LEFT JOIN copied USING (tenant_id)
GROUP BY tenant_id
HAVING count(*) FILTER (status_label = 'Other Unit') = 0
