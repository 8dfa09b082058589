SELECT DISTINCT tenant_id, person_id, option_id,
       first_name || ' ' || last_name || ' was in Secondary Units: ' || option_value AS sentence
FROM custom_field_value
JOIN secondary_fields USING (tenant_id, field_id)
JOIN custom_field_option USING (tenant_id, field_id, option_id)
JOIN person USING (tenant_id, person_id)
