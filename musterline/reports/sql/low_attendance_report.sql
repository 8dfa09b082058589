SELECT tenant_id, person_id, unit_id, count(*) AS days_marked,
       sum(present)::BIGINT AS days_attended,
       100 * sum(present) / count(*) AS attendance_percent
FROM person_days
JOIN eligible_people USING (tenant_id, person_id)
JOIN periods USING (tenant_id)
WHERE meet_date > last_day - 84
GROUP BY ALL
HAVING 2 * days_attended < days_marked
