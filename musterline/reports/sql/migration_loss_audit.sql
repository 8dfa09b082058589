WITH surviving AS (
    SELECT * FROM backported_marks JOIN rollup_groups USING (tenant_id, group_id) WHERE present = 1
)
SELECT m.tenant_id, m.meet_date, m.person_id,
       CASE WHEN p.person_id IS NULL THEN 'unknown_person'
            WHEN u.unit_id IS NULL THEN 'no_unit'
            WHEN u.unit_id NOT IN (SELECT unit_id FROM unit_groups) THEN 'no_group'
            ELSE 'null_merge' END AS reason
FROM marks m
ANTI JOIN surviving USING (tenant_id, meet_date, person_id)
LEFT JOIN person p ON p.tenant_id = m.tenant_id AND p.person_id = m.person_id
LEFT JOIN unit u ON u.tenant_id = p.tenant_id AND u.unit_id = p.unit_id
WHERE m.group_id = 0 AND m.present = 1
