WITH picks AS (
    SELECT DISTINCT tenant_id, person_id, option_value, true AS picked
    FROM custom_field_option
    JOIN secondary_fields USING (tenant_id, field_id)
    JOIN custom_field_value USING (tenant_id, option_id)
)
SELECT tenant_id, unnest(['with_secondary', 'all']) AS scope,
       unnest([count(picked), count(*)]) AS entries
FROM person
LEFT JOIN picks USING (tenant_id, person_id)
GROUP BY tenant_id
