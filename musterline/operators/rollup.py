"""Roll up group attendance into one presence flag per person and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.keys import DAY_KEY, PERSON_DAY_KEY, UNIT_LEVEL
from musterline.operators.groups import get_rollup_groups
from musterline.operators.registers import (
    merge_registers,
    build_presence_registers,
    build_registers,
    unpack_registers,
)
from musterline.sources.tables import Tables


def build_rollup_registers(tables: Tables) -> DataFrame:
    """Build registers for all roll-up groups, including ``is_attendance_group``."""
    return build_registers(tables.attendance, get_rollup_groups(tables))


def build_rollup_presence(tables: Tables) -> DataFrame:
    """Like ``build_rollup_registers``, using present marks only."""
    return build_presence_registers(tables.attendance, get_rollup_groups(tables))


def unpack_daily_presence(daily_registers: DataFrame) -> DataFrame:
    """Unpack registers already merged by day into one ``present`` flag per person and day."""
    return unpack_registers(daily_registers, "marked", "present").select(
        *PERSON_DAY_KEY, "present"
    )


def roll_up(registers: DataFrame) -> DataFrame:
    """Return one row per marked person and day, with ``present`` 1 if any mark is present, else 0."""
    return unpack_daily_presence(merge_registers(registers, *DAY_KEY))


def build_unit_marks(
    registers: DataFrame, daily_registers: DataFrame | None = None
) -> DataFrame:
    """Build unit-level ``attendance`` rows from the roll-up.

    ``marked_at`` is set to the start of the day so that reruns are idempotent.
    Pass ``daily_registers`` to reuse registers that are already merged by day.
    """
    return (
        roll_up(registers)
        if daily_registers is None
        else unpack_daily_presence(daily_registers)
    ).select(
        "person_id",
        "tenant_id",
        F.lit(UNIT_LEVEL).cast("bigint").alias("group_id"),
        "meet_date",
        "present",
        F.lit(None).cast("bigint").alias("checkin_id"),
        F.col("meet_date").cast("timestamp_ntz").alias("marked_at"),
    )


def get_tenant_date_ranges(attendance: DataFrame) -> DataFrame:
    """Return each tenant's ``first_day`` and ``last_day`` with any attendance mark."""
    return attendance.groupBy("tenant_id").agg(
        F.min("meet_date").alias("first_day"), F.max("meet_date").alias("last_day")
    )
