"""Registry of the jobs, streams and reports that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from musterline.models import likelihood, meetings, segments
from musterline.plans import (
    backport,
    exchange,
    incremental,
    ingest,
    install,
    legacy_groups,
    memberships,
    refresh,
    rollup,
    safety_copies,
    setup,
    teardown,
)
from musterline.reports import (
    categories,
    changes,
    data_quality,
    follow_up,
    group_links,
    headcounts,
    installation,
    members,
    migration,
    people,
    preflight,
    sketches,
    units,
)
from musterline.streaming.installation import stream_installed_tables
from musterline.streaming.memberships import stream_memberships
from musterline.streaming.rollup import stream_absence_alerts, stream_rollup_attendance
from musterline.streaming.tallies import (
    stream_group_totals,
    stream_refresh_windows,
    stream_unit_headcounts,
)

Query = Callable[..., DataFrame]


def _index_by_name(*functions: Query) -> dict[str, Query]:
    return {function.__name__: function for function in functions}


# Batch jobs that take a source and operate on an output directory.
JOBS = _index_by_name(
    install.install_all_steps,
    legacy_groups.rename_near_miss_groups,
    setup.create_attendance_groups,
    setup.create_secondary_field,
    setup.register_secondary_report,
    legacy_groups.fill_secondary_field,
    memberships.sync_member_statuses,
    memberships.regenerate_memberships,
    backport.backport_unit_history,
    backport.backport_headcounts,
    safety_copies.keep_safety_copies,
    rollup.regenerate_unit_attendance,
    rollup.regenerate_unit_headcounts,
    incremental.update_unit_headcounts,
    refresh.refresh,
    incremental.roll_up_new_marks,
    incremental.find_changed_days,
    ingest.ingest_attendance,
    ingest.ingest_people_dump,
    exchange.take_up_export,
    exchange.adopt_export,
    exchange.read_table,
    exchange.unlisted_folders,
    rollup.undo_rollup,
    teardown.secondary_unit_listing,
    teardown.purge_group_attendance,
    teardown.purge_group_headcounts,
    teardown.purge_group_memberships,
    teardown.teardown_attendance_groups,
    install.restore_backup,
)

# Streaming jobs that watch an export's files and keep the output tables up to date.
STREAMS = _index_by_name(
    stream_installed_tables,
    stream_rollup_attendance,
    stream_group_totals,
    stream_unit_headcounts,
    stream_memberships,
    stream_refresh_windows,
    stream_absence_alerts,
)

# Reports never modify their source, which may be a warehouse's tables.
REPORTS = _index_by_name(
    preflight.list_attendance_groups,
    preflight.rollup_group_set,
    preflight.near_miss_group_names,
    preflight.check_setup,
    preflight.check_references,
    installation.installation_figures,
    installation.person_figures,
    people.person_count,
    people.person_eligibility,
    people.secondary_unit_pairs,
    people.people_with_secondary_units,
    people.seed_secondary_units,
    people.suggest_secondary_units,
    members.memberships_with_status_map,
    members.membership_regeneration_diff,
    members.marking_sheets,
    members.name_label_list,
    members.attendance_by_member_status,
    headcounts.group_total_present,
    headcounts.group_extras,
    headcounts.daily_extras,
    headcounts.unit_total_present,
    headcounts.unit_headcount_explained,
    headcounts.tenant_headcount,
    headcounts.incomplete_meetings,
    migration.migration_loss_audit,
    migration.rollup_drift,
    migration.attended_elsewhere,
    migration.rollup_by_weekday,
    migration.unit_headcount_reconciliation,
    changes.people_fingerprint,
    changes.membership_fingerprint,
    changes.people_ordered_digest,
    changes.membership_ordered_digest,
    data_quality.suspect_headcounts,
    data_quality.marking_delays,
    data_quality.unlisted_attenders,
    follow_up.person_attendance_history,
    follow_up.low_attendance_report,
    follow_up.absence_streaks,
    follow_up.newcomer_retention,
    units.unit_weekly_trend,
    units.unit_visit_matrix,
    group_links.group_overlap,
    group_links.linked_groups,
    categories.category_paths,
    categories.category_attendance,
    sketches.approx_distinct_attenders,
    sketches.approx_extras_quantiles,
    likelihood.learn_attendance_likelihood,
    meetings.impute_missing_headcounts,
    meetings.forecast_group_attendance,
    segments.cluster_attendance_patterns,
    exchange.write_export,
)

ALL = JOBS | STREAMS | REPORTS
