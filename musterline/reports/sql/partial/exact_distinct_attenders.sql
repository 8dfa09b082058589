SELECT tenant_id, date_trunc('month', meet_date)::DATE AS month_start,
       count(DISTINCT (tenant_id, person_id)) AS attenders
FROM attendance
WHERE present = 1
GROUP BY CUBE (tenant_id, month_start)
