WITH presences AS (SELECT * FROM rollup_marks WHERE present = 1),
people AS (
    SELECT tenant_id, meet_date, count(*) AS present_marks, count(DISTINCT person_id) AS attenders
    FROM presences
    GROUP BY ALL
),
guests AS (
    SELECT tenant_id, meet_date, sum(headcount - marked)::BIGINT AS unnamed
    FROM (SELECT DISTINCT * FROM group_headcount)
    JOIN (SELECT tenant_id, meet_date, group_id, count(*) AS marked FROM presences GROUP BY ALL)
        USING (tenant_id, meet_date, group_id)
    GROUP BY ALL
)
SELECT tenant_id, meet_date, present_marks, attenders, coalesce(unnamed, 0) AS extras,
       attenders + coalesce(unnamed, 0) AS headcount
FROM people
LEFT JOIN guests USING (tenant_id, meet_date)
