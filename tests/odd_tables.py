"""A synthetic export covering the edge cases that the schemas allow.

It contains duplicate, null and near-match names; negative and sparse ids; cross-tenant foreign keys;
category cycles; duplicate rows; and timestamps in a daylight saving gap. The malformed names are
invented for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support import Sample

TENANTS = (1, -7, 2**40, 5, 6, 9)
UNIT_NAMES = ("Early", "Early", "Late", "Caf\u00e9", "Noon", "", "Dusk", None)
MISSPELT_GROUP_NAMES = (
    "early attendance",
    " Late\t Attendance\n",
    "Cafe\u0301 Attendance",
    "DUSK Attendance",
)
PERSON_NAMES = (
    "Lee",
    "lee",
    "",
    None,
    "NULL",
    "\\N",
    "a\tb\\n\r\n",
    "\U0001f600",
    "\uff5e",
    " é ",
)
LABELS = ("Member", "Leader", "Other Unit", "Regular", "Regular", "Guest", "", None)
FIELD_NAMES = (
    "Secondary Units",
    "Secondary Units",
    "Secondary Units",
    "secondary units",
    None,
)
CATEGORY_NAMES = (
    "Unit Attendance Groups",
    "Unit Attendance Groups",
    "Youth",
    "a > b",
    "",
    None,
)
WEEKDAY_MASKS = (1, 1, 1, 1, 9, 65, 8, 0, -1, None)
DAYS = [
    date(2025, 11, 16) + timedelta(weeks=n)
    for n in (0, 1, 4, 7, 8, 9, 12, 14, 15, 16, 18)
]
DAYS += [date(2025, 12, 31), date(2026, 2, 28), date(2026, 3, 25)]
TIMES = (
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 11, 16),
    datetime(2026, 1, 31, 23, 59, 59, 120000),
    datetime(2026, 1, 31, 23, 59, 59, 120001),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
)
SAVED_AT = (time(0), time(2, 30), time(9, 9, 59, 999999), time(9, 10), time(23, 59, 59))
HEADCOUNTS = (None, 0, 2, 5, 9, 14, 90, 2**31 - 1)
TABLES_WITH_DUPLICATES = (
    "custom_field_value",
    "membership",
    "attendance",
    "group_headcount",
    "unit_headcount",
)
ROWS_PER_TENANT = {
    "unit": 6,
    "category": 9,
    "group": 14,
    "status": 12,
    "field": 3,
    "option": 9,
    "person": 24,
}


class _EdgeCaseSample(Sample):
    def __init__(self, seed: int):
        super().__init__()
        self.random = random.Random(seed)
        self.pick = self.random.choice
        id_pool = [
            *range(-90, 0),
            *range(1, 130),
            *range(2**45, 2**45 + 6000, 200),
            -(2**63),
        ]
        self.ids = {}
        for entity, count in ROWS_PER_TENANT.items():
            sampled_ids = self.random.sample(id_pool, count * len(TENANTS))
            self.ids[entity] = {
                tenant: sampled_ids[n :: len(TENANTS)]
                for n, tenant in enumerate(TENANTS)
            }

    def own(self, entity: str) -> list[int]:
        return self.ids[entity][self.tenant]

    def link(self, entity: str, nullable: bool = True) -> int | None:
        """Return a foreign key: usually from this tenant, otherwise from any tenant, dangling or null."""
        if self.random.random() < 0.85:
            return self.pick(self.own(entity))
        edge_case_ids = [
            self.pick(self.ids[entity][self.pick(TENANTS)]),
            2**46 + self.random.randrange(3),
        ]
        return self.pick(edge_case_ids + [None] * nullable)

    def add_setup(self) -> None:
        pick, ranks = self.pick, (None, *range(8))
        unit_names = [pick(UNIT_NAMES) for _ in self.own("unit")]
        for unit_id, name in zip(self.own("unit"), unit_names):
            self.unit(unit_id, name, pick(WEEKDAY_MASKS))
        for category_id in self.own("category"):
            parent_id = pick([None, self.link("category"), self.link("category")])
            self.category(category_id, pick(CATEGORY_NAMES), parent_id)
        exact_match_names = [
            f"{name} Attendance" for name in unit_names[:4] if name is not None
        ]
        for group_id in self.own("group"):
            name = pick([*exact_match_names, *MISSPELT_GROUP_NAMES, "Choir", None])
            self.group(
                group_id,
                name,
                pick(WEEKDAY_MASKS),
                pick([0, 0, 0, 1, None]),
                self.link("category"),
            )
        for status_id in self.own("status"):
            kind = pick(["person", "member"])
            self.status(
                status_id, kind, pick(LABELS), pick(ranks), pick([1, 1, 1, 1, 0, None])
            )
        for field_id in self.own("field"):
            self.field(field_id, pick(FIELD_NAMES), pick(ranks))
        for option_id in self.own("option"):
            self.option(option_id, self.link("field"), pick(UNIT_NAMES), pick(ranks))

    def add_people(self) -> None:
        pick, link = self.pick, self.link
        for person_id in self.own("person"):
            names = pick(PERSON_NAMES), pick(PERSON_NAMES)
            self.person(person_id, link("unit"), link("status"), *names, pick(TIMES))
        for _ in range(25):
            self.value(link("person", False), link("field", False), link("option"))
        for _ in range(150):
            group_id = pick([0, *(link("group", False) for _ in range(15))])
            self.member(link("person", False), group_id, link("status"), pick(TIMES))

    def add_day(self, meet_date: date) -> None:
        pick, link = self.pick, self.link
        for group_id in {0, *(link("group", False) for _ in range(10))}:
            for person_id in {
                link("person", False) for _ in range(pick([1, 4, 20, 40]))
            }:
                delay = timedelta(pick([0, 0, 0, -1, 1, 70]))
                saved_at = datetime.combine(meet_date + delay, pick(SAVED_AT))
                present = pick([1, 1, 0, 0, None])
                self.mark(
                    person_id, group_id, present, meet_date, pick([None, 7]), saved_at
                )
        for _ in range(pick([0, 3, 12])):
            self.group_count(link("group", False), pick(HEADCOUNTS), meet_date)
            self.unit_count(link("unit", False), pick(HEADCOUNTS), meet_date)

    def remove(self, table: str, tenant_id: int, **filters) -> None:
        conditions = {"tenant_id": tenant_id, **filters}.items()
        self.rows[table] = [
            row for row in self.rows[table] if not conditions <= row.items()
        ]


def make_edge_case_sample(seed: int = 1) -> Sample:
    """Generate random rows for six tenants, leaving some tables empty for some tenants."""
    sample = _EdgeCaseSample(seed)
    for sample.tenant in TENANTS:
        sample.add_setup()
        sample.add_people()
        for meet_date in sample.random.sample(DAYS, len(DAYS) - 2):
            sample.add_day(meet_date)
    sample.remove("status_option", 5, status_kind="member")
    for table in ("grp", "grp_category", "custom_field"):
        sample.remove(table, 6)
    for table in ("person", "unit"):
        sample.remove(table, 9)
    for table in TABLES_WITH_DUPLICATES:
        rows = sample.rows[table]
        rows += sample.random.choices(rows, k=len(rows) // 8) + rows[:1] * 50
        sample.random.shuffle(rows)
    return sample
