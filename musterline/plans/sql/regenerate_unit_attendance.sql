SELECT tenant_id, meet_date, person_id, group_id, present, checkin_id FROM marks WHERE group_id <> 0
UNION ALL
SELECT tenant_id, meet_date, person_id, 0, present, NULL FROM person_days
