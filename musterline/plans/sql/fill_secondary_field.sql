SELECT tenant_id, person_id, field_id, min(option_id) AS option_id, option_value
FROM implied_units
JOIN (SELECT tenant_id, min(field_id) AS field_id FROM secondary_fields GROUP BY ALL)
    USING (tenant_id)
JOIN custom_field_option USING (tenant_id, field_id, option_value)
GROUP BY ALL
