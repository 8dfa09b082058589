WITH fields AS (
    SELECT tenant_id, min(field_id) FILTER (field_name = 'Secondary Units') AS field_id,
           max(sort_rank) + 1 AS next_rank
    FROM (FROM custom_field UNION ALL BY NAME SELECT tenant_id FROM unit)
    GROUP BY ALL
),
kept AS (
    SELECT tenant_id, option_value FROM custom_field_option JOIN fields USING (tenant_id, field_id)
),
options AS (
    SELECT *, false AS option_is_new FROM kept
    UNION ALL
    SELECT u.tenant_id, unit_name, true
    FROM unit u
    ANTI JOIN kept k ON k.tenant_id = u.tenant_id AND option_value = unit_name
    WHERE recording_days > 0
)
SELECT tenant_id, if(field_id IS NULL, next_rank, sort_rank) AS field_rank,
       field_id IS NULL AS field_is_new, option_value, option_is_new
FROM fields
LEFT JOIN custom_field USING (tenant_id, field_id)
LEFT JOIN options USING (tenant_id)
