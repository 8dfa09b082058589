SELECT tenant_id, meet_date,
       count(*) FILTER (s.present = d.present) AS agreeing,
       count(*) FILTER (s.person_id = d.person_id AND s.present IS DISTINCT FROM d.present)
           AS differing,
       count(*) FILTER (d.person_id IS NULL) AS only_stored,
       count(*) FILTER (s.person_id IS NULL) AS only_derived
FROM (SELECT * FROM marks WHERE group_id = 0) s
FULL JOIN person_days d USING (tenant_id, meet_date, person_id)
GROUP BY 1, 2
