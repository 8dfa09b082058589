SELECT tenant_id, meet_date, person_id, coalesce(max(present), 0) AS present,
       count(*) FILTER (present = 1) AS groups_present
FROM marks
JOIN grp USING (tenant_id, group_id)
WHERE group_id IN (SELECT group_id FROM attendance_groups)
   OR (is_archived = 0 AND recording_days > 0 AND recording_days & (1 << dayofweek(meet_date)) > 0)
GROUP BY ALL
