WITH listed AS (
    SELECT tenant_id, group_id, person_id, first_name, last_name, min(sort_rank) AS sort_rank
    FROM membership
    JOIN attendance_groups USING (tenant_id, group_id)
    LEFT JOIN member_statuses USING (tenant_id, status_id)
    JOIN person USING (tenant_id, person_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY tenant_id, group_id
    ORDER BY sort_rank NULLS LAST, last_name NULLS LAST, first_name NULLS LAST, person_id
) AS list_position
FROM listed
