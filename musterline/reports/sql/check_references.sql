WITH members AS (SELECT DISTINCT * FROM membership),
field_values AS (SELECT DISTINCT * FROM custom_field_value),
broken AS (
    SELECT tenant_id, 'attendance.person_id' AS link, person_id AS id
    FROM marks ANTI JOIN person USING (tenant_id, person_id)
    UNION ALL
    SELECT tenant_id, 'attendance.group_id', nullif(group_id, 0)
    FROM marks ANTI JOIN grp USING (tenant_id, group_id)
    UNION ALL
    SELECT tenant_id, 'membership.person_id', person_id
    FROM members ANTI JOIN person USING (tenant_id, person_id)
    UNION ALL
    SELECT tenant_id, 'membership.group_id', group_id
    FROM members ANTI JOIN grp USING (tenant_id, group_id)
    UNION ALL
    SELECT tenant_id, 'membership.status_id', status_id
    FROM members ANTI JOIN member_statuses USING (tenant_id, status_id)
    UNION ALL
    SELECT tenant_id, 'person.unit_id', unit_id
    FROM person ANTI JOIN unit USING (tenant_id, unit_id)
    UNION ALL
    SELECT tenant_id, 'person.status_id', status_id
    FROM person ANTI JOIN person_statuses USING (tenant_id, status_id)
    UNION ALL
    SELECT tenant_id, 'group_headcount.group_id', group_id
    FROM (SELECT DISTINCT * FROM group_headcount) ANTI JOIN grp USING (tenant_id, group_id)
    UNION ALL
    SELECT tenant_id, 'unit_headcount.unit_id', unit_id
    FROM (SELECT DISTINCT * FROM unit_headcount) ANTI JOIN unit USING (tenant_id, unit_id)
    UNION ALL
    SELECT tenant_id, 'custom_field_value.person_id', person_id
    FROM field_values ANTI JOIN person USING (tenant_id, person_id)
    UNION ALL
    SELECT tenant_id, 'custom_field_value.option_id', option_id
    FROM field_values ANTI JOIN custom_field_option USING (tenant_id, option_id)
)
SELECT tenant_id, link, count(*) AS broken_rows, count(DISTINCT id) AS broken_ids
FROM broken
WHERE id IS NOT NULL
GROUP BY ALL
