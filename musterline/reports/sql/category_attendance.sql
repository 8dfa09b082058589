WITH RECURSIVE above AS (
    SELECT tenant_id, group_id, category_id, parent_id
    FROM grp JOIN grp_category USING (tenant_id, category_id)
    UNION
    SELECT a.tenant_id, a.group_id, c.category_id, c.parent_id
    FROM above a JOIN grp_category c ON c.tenant_id = a.tenant_id AND c.category_id = a.parent_id
)
SELECT tenant_id, category_id, meet_date, count(DISTINCT person_id) AS attenders,
       count(DISTINCT group_id) AS groups_met
FROM marks
JOIN above USING (tenant_id, group_id)
WHERE present = 1
GROUP BY ALL
