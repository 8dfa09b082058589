WITH days AS (
    SELECT tenant_id, person_id, meet_date,
           max(meet_date) FILTER (present = 1) OVER (PARTITION BY tenant_id, person_id)
               AS last_attended
    FROM person_days
    JOIN person USING (tenant_id, person_id)
)
SELECT tenant_id, person_id, last_attended, count(*) AS days_missed
FROM days
WHERE last_attended IS NULL OR meet_date > last_attended
GROUP BY ALL
HAVING count(*) >= 3
