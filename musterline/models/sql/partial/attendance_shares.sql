SELECT tenant_id, person_id,
       count(DISTINCT meet_date) FILTER (present = 1 AND group_name IS NOT NULL)
           / count(DISTINCT meet_date) AS home_share,
       count(DISTINCT meet_date) FILTER (present = 1 AND group_name IS NULL)
           / count(DISTINCT meet_date) AS away_share
FROM rollup_marks
JOIN person USING (tenant_id, person_id)
LEFT JOIN unit_groups USING (tenant_id, unit_id, group_id)
GROUP BY ALL
HAVING count(DISTINCT meet_date) >= 4
