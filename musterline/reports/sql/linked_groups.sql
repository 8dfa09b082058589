WITH RECURSIVE visits AS (SELECT * FROM rollup_marks WHERE present = 1),
links AS (
    SELECT DISTINCT tenant_id, meet_date, a.group_id, b.group_id AS linked_id
    FROM visits a JOIN visits b USING (tenant_id, meet_date, person_id)
),
reached AS (
    SELECT tenant_id, meet_date, group_id, group_id AS origin FROM visits
    UNION
    SELECT tenant_id, meet_date, linked_id, origin
    FROM reached JOIN links USING (tenant_id, meet_date, group_id)
    WHERE origin < linked_id
),
clusters AS (
    SELECT tenant_id, meet_date, group_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
),
sizes AS (
    SELECT tenant_id, meet_date, cluster_id, count(DISTINCT group_id) AS cluster_groups,
           count(DISTINCT person_id) AS cluster_attenders
    FROM clusters JOIN visits USING (tenant_id, meet_date, group_id)
    GROUP BY ALL
)
SELECT * FROM clusters JOIN sizes USING (tenant_id, meet_date, cluster_id)
