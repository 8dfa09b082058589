SELECT tenant_id, person_id, count(meet_date) AS days_marked,
       count(*) FILTER (present = 1) AS days_attended,
       min(meet_date) FILTER (present = 1) AS first_attended,
       max(meet_date) FILTER (present = 1) AS last_attended,
       coalesce(string_agg(['A', 'P'][present + 1], '' ORDER BY meet_date), '') AS history
FROM person
LEFT JOIN person_days USING (tenant_id, person_id)
GROUP BY ALL
