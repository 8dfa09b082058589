SELECT tenant_id, person_id, option_id, first_name, last_name, unit_name AS home_unit, option_value,
       row_number() OVER (
           PARTITION BY tenant_id ORDER BY last_name NULLS FIRST, person_id, option_id
       ) AS list_position
FROM (
    SELECT DISTINCT tenant_id, person_id, option_id
    FROM custom_field_value JOIN secondary_fields USING (tenant_id, field_id)
)
JOIN custom_field_option USING (tenant_id, option_id)
JOIN person USING (tenant_id, person_id)
LEFT JOIN unit USING (tenant_id, unit_id)
