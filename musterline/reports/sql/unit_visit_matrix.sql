WITH cells AS (
    SELECT tenant_id, p.unit_id AS home_unit_id, g.unit_id AS visited_unit_id,
           count(DISTINCT (person_id, meet_date)) AS visits, count(DISTINCT person_id) AS visitors
    FROM marks
    JOIN unit_groups g USING (tenant_id, group_id)
    JOIN person p USING (tenant_id, person_id)
    WHERE present = 1
    GROUP BY ALL
)
SELECT *, visits / sum(visits) OVER (PARTITION BY tenant_id, home_unit_id) AS visit_share FROM cells
