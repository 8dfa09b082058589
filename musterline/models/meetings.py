"""Forecast marked attendance and impute headcounts for each meeting.

Each group is modeled from its own meetings. The number of meetings per group is bounded by the
number of dates, so a window partitioned by group can both fit and apply the model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.keys import GROUP_KEY, MEETING_KEY
from musterline.models.smoothing import (
    DEFAULT_CUTOFF,
    FULL_WEIGHT,
    recency_weight,
    smoothed_mean,
)
from musterline.operators.headcounts import count_present_per_attendance_group
from musterline.operators.rollup import build_rollup_presence
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, open_tables

# Prior weight of a group's overall mean in its per-weekday forecast.
GROUP_LEVEL_WEIGHT = FULL_WEIGHT / 4
# Prior weight of the global extra-attendee ratio, as a number of meetings with a headcount.
USUAL_EXTRAS_WEIGHT = 1


def forecast_group_attendance(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast ``total_present`` for meetings from ``cutoff`` on, for groups that met before it.

    The forecast is the group's smoothed, recency-weighted mean for that weekday. ``baseline`` is a
    naive forecast for comparison: the attendance at the group's last meeting before the cutoff.
    """
    meetings = count_present_per_attendance_group(
        build_rollup_presence(open_tables(spark, source))
    )
    group_window = Window.partitionBy(GROUP_KEY)
    weekday_window = Window.partitionBy(*GROUP_KEY, F.dayofweek("meet_date"))
    weight = recency_weight(cutoff)
    weighted_count = weight * F.col("total_present")
    group_mean = F.sum(weighted_count).over(group_window) / F.sum(weight).over(
        group_window
    )
    forecast = smoothed_mean(
        F.sum(weighted_count).over(weekday_window),
        F.sum(weight).over(weekday_window),
        group_mean,
        GROUP_LEVEL_WEIGHT,
    )
    training_date = F.when(F.col("meet_date") < cutoff, F.col("meet_date"))
    baseline = F.max_by("total_present", training_date).over(group_window)
    return meetings.withColumns({"baseline": baseline, "forecast": forecast}).where(
        (F.col("meet_date") >= cutoff) & F.col("baseline").isNotNull()
    )


def impute_missing_headcounts(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each marked meeting's headcount ``estimate`` and highest recorded count (``counted``).

    The estimate is the number marked present plus the group's median number of extra attendees
    (headcount minus marked present) before ``cutoff``. The median is robust to tenfold data entry
    errors, which would distort a mean. Groups with few headcounts are shrunk towards the median
    extra-attendee ratio across all tenants.
    """
    tables = open_tables(spark, source)
    headcounts = tables.group_headcount.groupBy(MEETING_KEY).agg(
        F.max("headcount").alias("counted")
    )
    meetings = materialize(
        count_present_per_attendance_group(build_rollup_presence(tables)).join(
            headcounts, MEETING_KEY, "left"
        )
    )
    total_present = F.col("total_present")
    extra_attendees = F.when(
        F.col("meet_date") < cutoff, F.col("counted") - total_present
    )
    global_extra_ratio = (
        meetings.agg(F.percentile_approx(extra_attendees / total_present, 0.5)).first()[
            0
        ]
        or 0
    )
    group_window = Window.partitionBy(GROUP_KEY)
    num_observations = F.count(extra_attendees).over(group_window)
    expected_extras = smoothed_mean(
        F.percentile(extra_attendees, 0.5).over(group_window) * num_observations,
        num_observations,
        total_present * round(global_extra_ratio, 2),
        USUAL_EXTRAS_WEIGHT,
    )
    return meetings.withColumn(
        "estimate", F.greatest(total_present + expected_extras, F.lit(0.0))
    )
