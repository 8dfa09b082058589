"""Business rules that each installation can configure without code changes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

SUNDAY_ONLY = 1


@dataclass(frozen=True)
class StatusMap:
    """Maps the ``sort_rank`` of a person's status to a member status label."""

    by_rank: Mapping[int, str]
    default: str


@dataclass(frozen=True)
class Rules:
    """Configuration for identifying, populating and rolling up attendance groups.

    Attributes:
        group_suffix: Suffix appended to a unit's name to identify its attendance group.
        category_name: Category assigned to new attendance groups.
        field_name: Custom field that lists a person's secondary units.
        report_name: Saved report that lists the people who use that field.
        other_status: Member status for people in the group of a unit other than their home unit.
        rollup_days: Active groups with exactly this weekday mask are also rolled up.
        nominated_groups: Names of additional groups to roll up, regardless of weekday mask.
        status_map: Mapping used to assign member statuses. If unset, people keep their own label.
        extras_of_all_groups: Include extras from all rolled-up groups, not just attendance groups.
        backport_only_uncounted: Backport a unit's headcount only to meetings with no headcount.
        rank_new_options_last: Rank a field's new options after its existing ones, not from 0.
        tenant_statuses: Per-tenant overrides mapping ``tenant_id`` and a person's ``status_id`` to
            an existing ``member_status_id``. Unmapped statuses fall back to the rules above.
        tenant_groups: Per-tenant overrides with ``tenant_id`` and ``group_id``. For listed tenants,
            these replace the groups selected above. Attendance groups are still rolled up.
    """

    group_suffix: str = " Attendance"
    category_name: str = "Unit Attendance Groups"
    field_name: str = "Secondary Units"
    report_name: str = "People In Secondary Units"
    other_status: str = "Other Unit"
    rollup_days: int = SUNDAY_ONLY
    nominated_groups: tuple[str, ...] = ()
    status_map: StatusMap | None = None
    extras_of_all_groups: bool = False
    backport_only_uncounted: bool = False
    rank_new_options_last: bool = False
    tenant_statuses: DataFrame | None = None
    tenant_groups: DataFrame | None = None

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse non-DataFrame attributes from a JSON object, using defaults for omitted ones."""
        config = json.loads(text)
        config["nominated_groups"] = tuple(config.get("nominated_groups", ()))
        if mapping := config.get("status_map"):
            by_rank = {int(rank): label for rank, label in mapping["by_rank"].items()}
            config["status_map"] = StatusMap(by_rank, mapping["default"])
        return cls(**config)


DEFAULT_RULES = Rules()
