SELECT *, total_present + sum_extras AS headcount
FROM unit_totals
JOIN day_extras USING (tenant_id, meet_date)
