SELECT tenant_id, person_id, group_id,
       CASE WHEN o.person_id IS NULL THEN 'added'
            WHEN n.person_id IS NULL THEN 'removed'
            ELSE 'status_changed' END AS change_kind,
       o.status_label AS old_label, n.status_label AS new_label
FROM latest_memberships o
FULL JOIN placements n USING (tenant_id, person_id, group_id)
WHERE o.person_id IS NULL OR n.person_id IS NULL OR o.status_label IS DISTINCT FROM n.status_label
