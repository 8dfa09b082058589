WITH RECURSIVE
marks AS (SELECT DISTINCT * FROM attendance),
unit_groups AS (
    SELECT g.tenant_id, g.group_id, u.unit_id, g.group_name
    FROM grp g
    JOIN unit u ON u.tenant_id = g.tenant_id AND g.group_name = u.unit_name || ' Attendance'
),
attendance_groups AS (SELECT DISTINCT tenant_id, group_id FROM unit_groups),
loose_names AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\r]+', ' ', 'g'), ' ') AS form
    FROM (
        SELECT tenant_id, unit_id, NULL AS group_id, unit_name || ' Attendance' AS name FROM unit
        UNION ALL
        SELECT tenant_id, NULL, group_id, group_name FROM grp
    )
),
near_misses AS (
    SELECT u.tenant_id, u.unit_id, g.group_id, g.name AS group_name, u.name AS wanted_name,
           u.unit_id IN (SELECT unit_id FROM unit_groups) AS unit_has_group
    FROM loose_names u
    JOIN loose_names g ON g.tenant_id = u.tenant_id AND g.form = u.form AND g.name <> u.name
    WHERE u.unit_id IS NOT NULL AND g.group_id IS NOT NULL
),
rollup_groups AS (
    SELECT tenant_id, group_id FROM attendance_groups
    UNION
    SELECT tenant_id, group_id FROM grp WHERE recording_days = 1 AND is_archived = 0
),
attendance_group_marks AS (SELECT * FROM marks JOIN attendance_groups USING (tenant_id, group_id)),
rollup_marks AS (SELECT * FROM marks JOIN rollup_groups USING (tenant_id, group_id)),
person_days AS (
    SELECT tenant_id, meet_date, person_id, coalesce(max(present), 0) AS present
    FROM rollup_marks
    GROUP BY ALL
),
periods AS (
    SELECT tenant_id, min(meet_date) AS first_day, max(meet_date) AS last_day
    FROM attendance
    GROUP BY ALL
),
meeting_totals AS (
    SELECT tenant_id, meet_date, group_id, count(*) AS total_present
    FROM attendance_group_marks
    WHERE present = 1
    GROUP BY ALL
),
meeting_extras AS (
    SELECT tenant_id, meet_date, group_id, headcount, total_present,
           headcount - total_present AS extras
    FROM (SELECT DISTINCT * FROM group_headcount)
    JOIN meeting_totals USING (tenant_id, meet_date, group_id)
),
day_extras AS (
    SELECT tenant_id, meet_date, sum(extras)::BIGINT AS sum_extras,
           string_agg(extras::VARCHAR, '+' ORDER BY group_id, extras) AS sum_explained
    FROM meeting_extras
    GROUP BY ALL
),
unit_totals AS (
    SELECT tenant_id, meet_date, unit_id, count(*) AS total_present
    FROM person_days
    JOIN person USING (tenant_id, person_id)
    WHERE present = 1
    GROUP BY ALL
),
unit_estimates AS (
    SELECT tenant_id, meet_date, unit_id, total_present + sum_extras AS headcount
    FROM unit_totals
    JOIN day_extras USING (tenant_id, meet_date)
    WHERE unit_id IS NOT NULL
),
backported_marks AS (
    SELECT tenant_id, meet_date, person_id, group_id,
           CASE WHEN m.marked_at IS NULL THEN c.present
                WHEN c.marked_at IS NULL THEN m.present
                ELSE m.present | c.present END AS present,
           CASE WHEN m.marked_at IS NULL THEN c.checkin_id ELSE m.checkin_id END AS checkin_id
    FROM marks m
    FULL JOIN (
        SELECT tenant_id, meet_date, person_id, g.group_id, present, checkin_id, marked_at
        FROM marks
        JOIN person USING (tenant_id, person_id)
        JOIN unit_groups g USING (tenant_id, unit_id)
        WHERE marks.group_id = 0
    ) c USING (tenant_id, meet_date, person_id, group_id)
),
member_statuses AS (SELECT * FROM status_option WHERE status_kind = 'member'),
person_statuses AS (SELECT * FROM status_option WHERE status_kind = 'person'),
secondary_fields AS (
    SELECT tenant_id, field_id FROM custom_field WHERE field_name = 'Secondary Units'
),
secondary_units AS (
    SELECT DISTINCT v.tenant_id, v.person_id, u.unit_id
    FROM custom_field_value v
    JOIN secondary_fields f ON (f.tenant_id = v.tenant_id AND f.field_id = v.field_id)
    JOIN custom_field_option o ON (o.tenant_id = v.tenant_id AND o.option_id = v.option_id)
    JOIN unit u ON (u.tenant_id = v.tenant_id AND u.unit_name = o.option_value)
),
implied_units AS (
    SELECT DISTINCT tenant_id, person_id, unit_id, unit_name AS option_value
    FROM membership
    JOIN unit_groups USING (tenant_id, group_id)
    JOIN unit USING (tenant_id, unit_id)
    JOIN (SELECT tenant_id, person_id, unit_id AS home_id FROM person) USING (tenant_id, person_id)
    LEFT JOIN member_statuses USING (tenant_id, status_id)
    ANTI JOIN secondary_units USING (tenant_id, person_id, unit_id)
    WHERE recording_days > 0 AND unit_id <> home_id AND status_label IS DISTINCT FROM 'Other Unit'
),
eligible_people AS (
    SELECT tenant_id, person_id, unit_id, created_at, status_label, sort_rank
    FROM person
    JOIN unit USING (tenant_id, unit_id)
    JOIN person_statuses USING (tenant_id, status_id)
    WHERE recording_days > 0 AND require_unit = 1
),
expected_in AS (
    SELECT DISTINCT tenant_id, person_id, group_id, true AS is_expected
    FROM (SELECT tenant_id, person_id, unit_id FROM person UNION SELECT * FROM secondary_units)
    JOIN unit_groups USING (tenant_id, unit_id)
),
placements AS (
    SELECT tenant_id, person_id, group_id,
           CASE WHEN is_expected THEN coalesce(status_label, first_label)
                ELSE 'Other Unit' END AS status_label,
           created_at
    FROM eligible_people
    JOIN attendance_groups USING (tenant_id)
    LEFT JOIN expected_in USING (tenant_id, person_id, group_id)
    LEFT JOIN (
        SELECT tenant_id, first(status_label ORDER BY status_id) AS first_label
        FROM member_statuses
        GROUP BY ALL
    ) USING (tenant_id)
),
latest_memberships AS (
    SELECT tenant_id, person_id, group_id, status_label
    FROM membership
    JOIN attendance_groups USING (tenant_id, group_id)
    LEFT JOIN member_statuses USING (tenant_id, status_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tenant_id, person_id, group_id
        ORDER BY created_at DESC NULLS LAST, status_id DESC NULLS LAST
    )
)
