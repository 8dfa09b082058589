"""Tests that compare reports with hand-computed results for one small synthetic tenant."""

from datetime import date, datetime

import pytest

from musterline import catalog
from tests.support import (
    ANN,
    BEN,
    EARLY,
    LATE,
    REGULAR,
    Sample,
    to_sorted_rows,
    make_two_service_sample,
    week,
)

CAT, DAN, NOON = 103, 104, 3
FIRST = week(0)
SECOND = week(1)
THIRD = week(2)
WEDNESDAY = date(2026, 2, 18)
JOINED_AT = datetime(2026, 2, 2)


@pytest.fixture(scope="module")
def parish(tmp_path_factory):
    sample = Sample().unit(EARLY, "Early").unit(LATE, "Late").unit(NOON, "Noon")
    sample.category(30, "All").category(31, "Unit Attendance Groups", 30).category(
        32, "Study", 30
    )
    sample.group(11, "Early Attendance", category=31).group(
        12, "Late Attendance", category=31
    )
    sample.group(13, "Class", category=32).group(14, "Midweek", days=8)
    sample.group(15, "noon attendance", days=0, category=31)
    sample.status(REGULAR, "person", "Regular").status(25, "member", "Member", rank=1)
    sample.status(26, "member", "Leader", rank=0).status(
        27, "member", "Other Unit", rank=2
    )
    sample.person(ANN, EARLY, REGULAR, created=JOINED_AT).person(
        BEN, LATE, REGULAR, "Ben", "Day"
    )
    sample.person(CAT, NOON, REGULAR, "Cat", "Fox", JOINED_AT).person(
        DAN, None, REGULAR, "Dan", None
    )
    sample.field(5).option(6, 5, "Late").option(7, 5, "Gone").value(ANN, 5, 6)
    sample.member(ANN, 11, 25).member(BEN, 11, 26).member(ANN, 12, 27).member(
        999, 12, 25
    )

    sample.mark(ANN, 11).mark(ANN, 11).mark(ANN, 12).mark(DAN, 11).mark(CAT, 0)
    sample.mark(BEN, 12, 0).mark(BEN, 13).group_count(11, 5).group_count(13, 4)
    sample.unit_count(EARLY, 4).unit_count(LATE, 9).unit_count(NOON, 1)

    sample.mark(ANN, 11, 1, THIRD, saved=datetime(2026, 2, 17))
    sample.mark(BEN, 11, 1, THIRD).mark(BEN, 12, 1, THIRD).mark(BEN, 14, 1, WEDNESDAY)
    sample.group_count(11, 30, THIRD).group_count(12, 0, THIRD)
    return sample.write(tmp_path_factory.mktemp("parish"))


EXPECTED_RESULTS = {
    "person_count": [(4,)],
    "list_attendance_groups": [
        (11, EARLY, "Early Attendance"),
        (12, LATE, "Late Attendance"),
    ],
    "rollup_group_set": [(11, True, True), (12, True, True), (13, False, True)],
    "near_miss_group_names": [(NOON, 15, "noon attendance", "Noon Attendance", False)],
    "check_setup": [
        ("group_without_unit", 15),
        ("option_without_unit", 7),
        ("unit_without_group", NOON),
    ],
    "check_references": [("membership.person_id", 1, 1)],
    "migration_loss_audit": [(FIRST, CAT, "no_group")],
    "person_eligibility": [
        *((person_id, True, "eligible") for person_id in (ANN, BEN, CAT)),
        (DAN, False, "no_unit"),
    ],
    "secondary_unit_pairs": [(ANN, LATE)],
    "seed_secondary_units": [(BEN, EARLY, "Early")],
    "people_with_secondary_units": [(ANN, 6, "Ann", "Lee", "Early", "Late", 1)],
    "marking_sheets": [
        (11, ANN, "Ann", "Lee", 1, 2),
        (11, BEN, "Ben", "Day", 0, 1),
        (12, ANN, "Ann", "Lee", 2, 1),
    ],
    "name_label_list": [(11, ANN, "Ann Lee", False), (11, BEN, "Ben Day", True)],
    "memberships_with_status_map": [
        (ANN, 11, "Member", JOINED_AT),
        (ANN, 12, "Member", JOINED_AT),
        (BEN, 11, "Other Unit", None),
        (BEN, 12, "Member", None),
        (CAT, 11, "Other Unit", JOINED_AT),
        (CAT, 12, "Other Unit", JOINED_AT),
    ],
    "membership_regeneration_diff": [
        (ANN, 11, "status_changed", "Member", "Regular"),
        (ANN, 12, "status_changed", "Other Unit", "Regular"),
        (BEN, 11, "status_changed", "Leader", "Other Unit"),
        (BEN, 12, "added", None, "Regular"),
        (CAT, 11, "added", None, "Other Unit"),
        (CAT, 12, "added", None, "Other Unit"),
        (999, 12, "removed", "Member", None),
    ],
    "attendance_by_member_status": [
        (None, 3, 2, 2 / 3),
        ("Leader", 1, 1, 1.0),
        ("Member", 2, 2, 1.0),
        ("Other Unit", 1, 1, 1.0),
    ],
    "unlisted_attenders": [(BEN, 12, 1, THIRD, True), (DAN, 11, 1, FIRST, False)],
    "group_total_present": [
        (FIRST, 11, 2),
        (FIRST, 12, 1),
        (THIRD, 11, 2),
        (THIRD, 12, 1),
    ],
    "unit_total_present": [
        *((FIRST, unit_id, 1) for unit_id in (None, EARLY, LATE)),
        *((THIRD, unit_id, 1) for unit_id in (EARLY, LATE)),
    ],
    "daily_extras": [(FIRST, 3, "3"), (THIRD, 27, "28+-1")],
    "tenant_headcount": [(FIRST, 4, 3, 6, 9), (THIRD, 3, 2, 27, 29)],
    "unit_headcount_reconciliation": [
        (FIRST, EARLY, 4, 4, 0, "same"),
        (FIRST, LATE, 9, 4, -5, "changed"),
        (FIRST, NOON, 1, None, None, "lost"),
        (THIRD, EARLY, None, 28, None, "new"),
        (THIRD, LATE, None, 28, None, "new"),
    ],
    "suspect_headcounts": [
        (THIRD, 11, 30, 2, 28, "far_too_high"),
        (THIRD, 12, 0, 1, -1, "below_marked"),
    ],
    "incomplete_meetings": [
        (11, SECOND, False, False),
        (12, FIRST, True, False),
        (12, SECOND, False, False),
    ],
    "marking_delays": [(0, 9, 0.9), (2, 1, 1.0)],
    "attended_elsewhere": [(FIRST, BEN, 1, 13, True)],
    "rollup_by_weekday": [
        (FIRST, ANN, 1, 2),
        (FIRST, BEN, 1, 1),
        (FIRST, DAN, 1, 1),
        (THIRD, ANN, 1, 1),
        (THIRD, BEN, 1, 2),
        (WEDNESDAY, BEN, 1, 1),
    ],
    "newcomer_retention": [(date(2026, 2, 1), 0, 2, 1, 0.5)],
    "unit_weekly_trend": [
        (unit_id, *weekly_stats)
        for unit_id in (EARLY, LATE)
        for weekly_stats in (
            (FIRST, 1, None, 1.0),
            (SECOND, 0, -1, 0.5),
            (THIRD, 1, 1, 2 / 3),
        )
    ],
    "unit_visit_matrix": [
        (None, EARLY, 1, 1, 1.0),
        (EARLY, EARLY, 2, 1, 2 / 3),
        (EARLY, LATE, 1, 1, 1 / 3),
        (LATE, EARLY, 1, 1, 0.5),
        (LATE, LATE, 1, 1, 0.5),
    ],
    "group_overlap": [(11, 12, 2, 2, 2, 0.5)],
    "linked_groups": [
        (FIRST, 11, 11, 2, 2),
        (FIRST, 12, 11, 2, 2),
        (FIRST, 13, 13, 1, 1),
        (THIRD, 11, 11, 2, 2),
        (THIRD, 12, 11, 2, 2),
    ],
    "category_paths": [
        (30, "rooted", 30, 0, "All"),
        (31, "rooted", 30, 1, "All > Unit Attendance Groups"),
        (32, "rooted", 30, 1, "All > Study"),
    ],
    "category_attendance": [
        (30, FIRST, 3, 3),
        (30, THIRD, 2, 2),
        (31, FIRST, 2, 2),
        (31, THIRD, 2, 2),
        (32, FIRST, 1, 1),
    ],
    "person_attendance_history": [
        (ANN, 2, 2, FIRST, THIRD, "PP"),
        (BEN, 2, 2, FIRST, THIRD, "PP"),
        (CAT, 0, 0, None, None, ""),
        (DAN, 1, 1, FIRST, FIRST, "P"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, parish, name):
    assert (
        to_sorted_rows(catalog.REPORTS[name](spark, parish).drop("tenant_id"))
        == EXPECTED_RESULTS[name]
    )


def test_low_attendance_and_secondary_unit_suggestions_over_many_weeks(spark, tmp_path):
    sample = make_two_service_sample()
    for week_index in range(14):
        sample.mark(ANN, 12, int(week_index < 5), week(week_index))
        sample.mark(BEN, 12, week_index % 2, week(week_index))
    source = sample.write(tmp_path)
    low_attendance_df = catalog.REPORTS["low_attendance_report"](spark, source)
    assert to_sorted_rows(low_attendance_df) == [(1, ANN, EARLY, 12, 3, 25.0)]
    suggestions_df = catalog.REPORTS["suggest_secondary_units"](spark, source)
    assert to_sorted_rows(suggestions_df) == [(1, ANN, LATE, 5, 5)]
