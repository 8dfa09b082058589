SELECT tenant_id, days_late, count(*) AS marks, max(share) AS share_so_far
FROM (
    SELECT tenant_id, (marked_at::DATE - meet_date)::INTEGER AS days_late,
           cume_dist() OVER (PARTITION BY tenant_id ORDER BY marked_at::DATE - meet_date) AS share
    FROM marks
)
GROUP BY ALL
