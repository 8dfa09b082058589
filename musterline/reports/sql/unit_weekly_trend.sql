WITH busy AS (
    SELECT tenant_id, unit_id, meet_date - dayofweek(meet_date)::INTEGER AS week_start,
           count(DISTINCT person_id) AS people
    FROM person_days
    JOIN person USING (tenant_id, person_id)
    JOIN unit USING (tenant_id, unit_id)
    WHERE present = 1
    GROUP BY ALL
),
weeks AS (
    SELECT tenant_id, unit_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM busy
    GROUP BY tenant_id, unit_id
),
filled AS (
    SELECT tenant_id, unit_id, week_start, coalesce(people, 0) AS attenders
    FROM weeks LEFT JOIN busy USING (tenant_id, unit_id, week_start)
)
SELECT *, attenders - lag(attenders) OVER in_order AS weekly_change,
       avg(attenders) OVER (in_order ROWS 3 PRECEDING) AS average_4_weeks
FROM filled
WINDOW in_order AS (PARTITION BY tenant_id, unit_id ORDER BY week_start)
