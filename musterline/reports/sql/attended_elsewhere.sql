SELECT m.tenant_id, m.meet_date, m.person_id,
       count(*) FILTER (present = 1) AS groups_present,
       min(m.group_id) FILTER (present = 1) AS first_group_id,
       count(own.group_id) FILTER (present = 0) > 0 AS marked_absent_at_home
FROM rollup_marks m
JOIN person p USING (tenant_id, person_id)
SEMI JOIN unit_groups USING (tenant_id, unit_id)
LEFT JOIN unit_groups own ON own.unit_id = p.unit_id AND own.group_id = m.group_id
GROUP BY ALL
HAVING groups_present > 0 AND count(own.group_id) FILTER (present = 1) = 0
