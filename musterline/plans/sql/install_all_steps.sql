-- The ids of new groups are open, so groups go by a text key: 'stored 7' or 'new 3'.
WITH all_groups AS (
    SELECT tenant_id, 'stored ' || group_id AS group_key, group_name FROM grp
    UNION ALL
    SELECT tenant_id, 'new ' || unit_id, unit_name || ' Attendance'
    FROM unit ANTI JOIN unit_groups USING (tenant_id, unit_id)
    WHERE recording_days <> 0
),
pairs AS (
    SELECT g.tenant_id, group_key, unit_id
    FROM all_groups g
    JOIN unit u ON u.tenant_id = g.tenant_id AND group_name = unit_name || ' Attendance'
),
own_groups AS (SELECT DISTINCT tenant_id, group_key FROM pairs),
merged AS (
    SELECT tenant_id, meet_date, person_id, group_key,
           CASE WHEN count(present) = count(*) THEN max(present) END AS present
    FROM (
        SELECT tenant_id, meet_date, person_id, 'stored ' || group_id AS group_key, present
        FROM marks
        UNION ALL
        SELECT tenant_id, meet_date, person_id, group_key, present
        FROM marks JOIN person USING (tenant_id, person_id) JOIN pairs USING (tenant_id, unit_id)
        WHERE group_id = 0
    )
    GROUP BY ALL
),
counts AS (
    SELECT tenant_id, meet_date, 'stored ' || group_id AS group_key, headcount FROM group_headcount
    UNION
    SELECT tenant_id, meet_date, group_key, headcount
    FROM unit_headcount JOIN pairs USING (tenant_id, unit_id)
),
meetings AS (
    SELECT tenant_id, meet_date, group_key, count(*) AS marked, sum(present) AS came
    FROM merged JOIN own_groups USING (tenant_id, group_key)
    GROUP BY ALL
),
days AS (
    SELECT tenant_id, meet_date, person_id, coalesce(max(present), 0) AS present
    FROM merged
    JOIN (SELECT * FROM own_groups UNION SELECT tenant_id, 'stored ' || group_id FROM rollup_groups)
        USING (tenant_id, group_key)
    GROUP BY ALL
),
estimates AS (
    SELECT tenant_id, meet_date, unit_id, count(*) + max(extras) AS headcount
    FROM days
    JOIN person USING (tenant_id, person_id)
    JOIN (
        SELECT tenant_id, meet_date, sum(headcount - came) AS extras
        FROM counts JOIN meetings USING (tenant_id, meet_date, group_key)
        WHERE came > 0
        GROUP BY ALL
    ) USING (tenant_id, meet_date)
    WHERE present = 1 AND unit_id IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id,
       (SELECT count(*) FROM own_groups WHERE tenant_id = t.tenant_id) AS attendance_groups,
       (SELECT count(*) FROM own_groups JOIN eligible_people USING (tenant_id)
        WHERE tenant_id = t.tenant_id) AS memberships,
       (SELECT coalesce(sum(marked), 0)::BIGINT FROM meetings WHERE tenant_id = t.tenant_id)
           AS group_marks,
       (SELECT count(*) FROM days WHERE tenant_id = t.tenant_id) AS unit_marks,
       (SELECT count(*) FROM days WHERE tenant_id = t.tenant_id AND present = 1) AS unit_present,
       (SELECT count(*) FROM estimates WHERE tenant_id = t.tenant_id) AS headcount_rows,
       (SELECT coalesce(sum(headcount), 0)::BIGINT FROM estimates WHERE tenant_id = t.tenant_id)
           AS headcount_sum
FROM (SELECT DISTINCT tenant_id FROM unit) t
