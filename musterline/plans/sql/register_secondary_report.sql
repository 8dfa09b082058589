SELECT tenant_id, 'People In Secondary Units' AS report_name, min(field_id) AS field_id,
       'any' AS field_criterion, 'first_name,last_name,home_unit,option_value' AS shown_columns,
       'last_name' AS sort_by
FROM secondary_fields
GROUP BY tenant_id
