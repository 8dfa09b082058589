WITH counted AS (
    SELECT tenant_id, meet_date, unit_id, max(headcount)::BIGINT AS headcount
    FROM unit_headcount
    GROUP BY ALL
)
SELECT tenant_id, meet_date, unit_id, c.headcount AS stored_count, e.headcount AS estimated_count,
       e.headcount - c.headcount AS difference,
       CASE WHEN e.unit_id IS NULL THEN 'lost'
            WHEN c.unit_id IS NULL THEN 'new'
            WHEN c.headcount IS NOT DISTINCT FROM e.headcount THEN 'same'
            ELSE 'changed' END AS outcome
FROM counted c
FULL JOIN unit_estimates e USING (tenant_id, meet_date, unit_id)
