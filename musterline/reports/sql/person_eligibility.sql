WITH judged AS (
    SELECT p.tenant_id, person_id,
           CASE WHEN u.unit_id IS NULL THEN 'no_unit'
                WHEN coalesce(recording_days, 0) <= 0 THEN 'unit_not_recorded'
                WHEN s.status_id IS NULL THEN 'no_status'
                WHEN require_unit IS DISTINCT FROM 1 THEN 'status_needs_no_unit'
                ELSE 'eligible' END AS reason
    FROM person p
    LEFT JOIN unit u ON u.tenant_id = p.tenant_id AND u.unit_id = p.unit_id
    LEFT JOIN person_statuses s ON s.tenant_id = p.tenant_id AND s.status_id = p.status_id
)
SELECT tenant_id, person_id, reason = 'eligible' AS eligible, reason FROM judged
