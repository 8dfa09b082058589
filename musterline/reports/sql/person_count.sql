SELECT tenant_id, count(*) AS people FROM person GROUP BY ALL
