SELECT *,
       CASE WHEN headcount >= 5 * total_present AND extras >= 20 THEN 'far_too_high'
            WHEN extras < 0 THEN 'below_marked'
            WHEN count(*) OVER (PARTITION BY tenant_id, meet_date, group_id) > 1
                THEN 'counted_twice'
       END AS suspicion
FROM meeting_extras
WHERE headcount IS NOT NULL
QUALIFY suspicion IS NOT NULL
