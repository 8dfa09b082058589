SELECT tenant_id, time_bucket(INTERVAL 10 MINUTE, marked_at) AS window_start, meet_date,
       count(*) AS marks, bool_or(marked_at::DATE > meet_date) AS is_late
FROM marks
WHERE group_id <> 0
GROUP BY ALL
