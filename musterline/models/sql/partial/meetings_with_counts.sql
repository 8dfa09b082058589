SELECT tenant_id, meet_date, group_id, total_present, max(headcount) AS counted
FROM meeting_totals
LEFT JOIN group_headcount USING (tenant_id, meet_date, group_id)
GROUP BY ALL
