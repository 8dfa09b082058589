"""Unit-level reports: weekly attendance trends and visits between units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.functions.calendar import week_start
from musterline.keys import GROUP_NAME_KEY, PERSON_KEY, UNIT_KEY
from musterline.operators.groups import attendance_groups, get_units_with_group_names
from musterline.operators.joins import lookup_join
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    count_attenders_by,
    unpack_by_person,
    build_presence_registers,
)
from musterline.operators.rollup import build_rollup_presence
from musterline.sources.tables import Source, open_tables


def unit_weekly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct attenders per unit and week, with weekly change and a 4-week moving average.

    Weeks start on Sunday. Gaps between a unit's first and last active week are filled with 0.
    """
    tables = open_tables(spark, source)
    presence = build_rollup_presence(tables).withColumn("week", week_start("meet_date"))
    active_weeks = count_attenders_by(presence, "week", tables.person, "unit_id").join(
        tables.unit.select(UNIT_KEY), UNIT_KEY
    )
    unit_window = Window.partitionBy(UNIT_KEY)
    # Fill gaps by exploding each active week into one row per week until the next active week.
    gap_days = F.date_diff(F.lead("week").over(unit_window.orderBy("week")), "week") - 1
    filled_weeks = (
        active_weeks.withColumn("gap", F.coalesce(gap_days, F.lit(0)))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "gap", F.lit(7))))
        .select(
            *UNIT_KEY,
            F.date_add("week", "days_on").alias("week_start"),
            F.when(F.col("days_on") == 0, F.col("attenders"))
            .otherwise(0)
            .alias("attenders"),
        )
    )
    week_window = unit_window.orderBy("week_start")
    return filled_weeks.withColumns(
        {
            "weekly_change": F.col("attenders") - F.lag("attenders").over(week_window),
            "average_4_weeks": F.avg("attenders").over(week_window.rowsBetween(-3, 0)),
        }
    )


def unit_visit_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits by home unit and visited unit, including visits to the home unit itself.

    A visit is a distinct combination of known person, date and visited unit. ``visit_share`` is the
    fraction of all visits from that home unit. People without a unit have a null home unit.
    """
    tables = open_tables(spark, source)
    presence = build_presence_registers(
        tables.attendance, attendance_groups(tables, "group_name")
    )
    home_unit_key = ["tenant_id", "home_unit_id"]
    visit_counts = (
        unpack_by_person(presence, "meet_date", "group_name")
        .groupBy(*PERSON_IN_BLOCK, "group_name")
        .count()
        .join(
            tables.person.select(*PERSON_KEY, F.col("unit_id").alias("home_unit_id")),
            PERSON_KEY,
        )
        .groupBy(*home_unit_key, "group_name")
        .agg(F.sum("count").alias("visits"), F.count("*").alias("visitors"))
    )
    units = get_units_with_group_names(tables).select(
        *GROUP_NAME_KEY, F.col("unit_id").alias("visited_unit_id")
    )
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy(home_unit_key))
    return lookup_join(visit_counts, units, GROUP_NAME_KEY).select(
        *home_unit_key,
        "visited_unit_id",
        "visits",
        "visitors",
        share.alias("visit_share"),
    )
