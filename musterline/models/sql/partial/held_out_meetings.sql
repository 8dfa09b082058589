WITH baselines AS (
    SELECT tenant_id, group_id, arg_max(total_present, meet_date) AS baseline
    FROM meeting_totals
    WHERE meet_date < '2026-03-01'
    GROUP BY ALL
)
SELECT *
FROM meeting_totals
JOIN baselines USING (tenant_id, group_id)
WHERE meet_date >= '2026-03-01'
