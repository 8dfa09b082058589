SELECT tenant_id, count(*) FILTER (group_id <> 0) AS entries
FROM (SELECT DISTINCT * FROM membership)
GROUP BY ALL
