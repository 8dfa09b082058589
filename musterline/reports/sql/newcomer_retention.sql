WITH followed AS (
    SELECT tenant_id, person_id, date_trunc('month', created_at)::DATE AS cohort_month,
           unnest(generate_series(0, date_diff('month', created_at::DATE, last_day)))::INTEGER
               AS months_later
    FROM person
    JOIN periods USING (tenant_id)
    WHERE created_at::DATE BETWEEN first_day AND last_day
)
SELECT f.tenant_id, cohort_month, months_later, count(DISTINCT f.person_id) AS cohort_size,
       count(DISTINCT d.person_id) AS attenders,
       count(DISTINCT d.person_id) / count(DISTINCT f.person_id) AS retention
FROM followed f
LEFT JOIN (SELECT * FROM person_days WHERE present = 1) d
    ON d.tenant_id = f.tenant_id AND d.person_id = f.person_id
   AND date_trunc('month', d.meet_date) = cohort_month + to_months(months_later)
GROUP BY ALL
