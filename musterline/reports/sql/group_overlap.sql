WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, group_id) AS of_group
    FROM rollup_marks
    WHERE present = 1
)
SELECT tenant_id, a.group_id AS group_a, b.group_id AS group_b, count(*) AS double_visits,
       count(DISTINCT person_id) AS people, count(DISTINCT meet_date) AS shared_days,
       count(*) / (max(a.of_group) + max(b.of_group) - count(*)) AS overlap
FROM visits a
JOIN visits b USING (tenant_id, meet_date, person_id)
WHERE a.group_id < b.group_id
GROUP BY ALL
