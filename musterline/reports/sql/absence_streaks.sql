WITH numbered AS (
    SELECT tenant_id, person_id, meet_date, present,
           row_number() OVER (PARTITION BY tenant_id, person_id ORDER BY meet_date DESC) AS nth,
           row_number() OVER (PARTITION BY tenant_id, person_id, present ORDER BY meet_date DESC)
               AS nth_alike
    FROM person_days
    JOIN person USING (tenant_id, person_id)
)
SELECT tenant_id, person_id, min(meet_date) AS first_absent, max(meet_date) AS last_absent,
       count(*) AS days_absent, min(nth) = 1 AS ongoing
FROM numbered
WHERE present = 0
GROUP BY tenant_id, person_id, nth - nth_alike
HAVING count(*) >= 3
