WITH days AS (
    SELECT tenant_id, group_id, recording_days,
           unnest(generate_series(min(meet_date), max(last_day), INTERVAL 1 DAY))::DATE AS meet_date
    FROM attendance_group_marks
    JOIN grp USING (tenant_id, group_id)
    JOIN periods USING (tenant_id)
    WHERE is_archived = 0 AND recording_days > 0
    GROUP BY tenant_id, group_id, recording_days
),
marked AS (SELECT DISTINCT tenant_id, group_id, meet_date, true AS found FROM attendance),
counted AS (
    SELECT DISTINCT tenant_id, group_id, meet_date, true AS found
    FROM group_headcount
    WHERE headcount IS NOT NULL
)
SELECT tenant_id, group_id, meet_date,
       marked.found IS NOT NULL AS has_marks, counted.found IS NOT NULL AS has_headcount
FROM days
LEFT JOIN marked USING (tenant_id, group_id, meet_date)
LEFT JOIN counted USING (tenant_id, group_id, meet_date)
WHERE recording_days & (1 << dayofweek(meet_date)) > 0
  AND (marked.found IS NULL OR counted.found IS NULL)
