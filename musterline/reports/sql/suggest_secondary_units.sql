WITH there AS (
    SELECT tenant_id, person_id, unit_id, count(DISTINCT meet_date) AS days_there
    FROM marks JOIN unit_groups USING (tenant_id, group_id)
    WHERE present = 1
    GROUP BY ALL
),
anywhere AS (
    SELECT tenant_id, person_id, unit_id AS home_id, count(DISTINCT meet_date) AS days_anywhere
    FROM attendance_group_marks JOIN eligible_people USING (tenant_id, person_id)
    WHERE present = 1
    GROUP BY ALL
)
SELECT tenant_id, person_id, unit_id, days_there, days_anywhere
FROM there
JOIN anywhere USING (tenant_id, person_id)
JOIN unit USING (tenant_id, unit_id)
ANTI JOIN secondary_units USING (tenant_id, person_id, unit_id)
WHERE recording_days > 0 AND unit_id <> home_id
  AND days_there >= 4 AND 4 * days_there >= days_anywhere
