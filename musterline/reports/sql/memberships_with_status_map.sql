SELECT tenant_id, person_id, group_id,
       CASE WHEN is_expected IS NULL THEN 'Other Unit'
            WHEN sort_rank IN (0, 1, 2, 6) THEN 'Member'
            WHEN sort_rank = 3 THEN 'Leader'
            ELSE 'Fringe' END AS status_label,
       created_at
FROM eligible_people
JOIN attendance_groups USING (tenant_id)
LEFT JOIN expected_in USING (tenant_id, person_id, group_id)
