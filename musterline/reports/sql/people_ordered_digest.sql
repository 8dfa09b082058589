WITH options AS (
    SELECT tenant_id, option_id, option_value
    FROM custom_field_option JOIN secondary_fields USING (tenant_id, field_id)
),
texts AS (
    SELECT tenant_id, person_id, option_id,
           concat_ws(person_id::VARCHAR, unit_id, status_id, option_value) AS entry
    FROM (SELECT DISTINCT * FROM custom_field_value)
    JOIN options USING (tenant_id, option_id)
    JOIN person USING (tenant_id, person_id)
)
SELECT tenant_id, count(entry) AS entries,
       md5(string_agg(entry, ',' ORDER BY person_id, option_id)) AS digest
FROM (SELECT DISTINCT tenant_id FROM person)
LEFT JOIN texts USING (tenant_id)
GROUP BY ALL
