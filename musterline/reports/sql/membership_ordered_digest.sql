WITH texts AS (
    SELECT DISTINCT *,
           CASE WHEN group_id <> 0 THEN concat_ws(
               '#', person_id, group_id, status_id, strftime(created_at, '%Y-%m-%d %H:%M:%S')
           ) END AS entry
    FROM membership
)
SELECT tenant_id, count(entry) AS entries,
       md5(string_agg(
           entry, ',' ORDER BY created_at NULLS FIRST, person_id, group_id, status_id NULLS FIRST
       )) AS digest
FROM texts
GROUP BY ALL
