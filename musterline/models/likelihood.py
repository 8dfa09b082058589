"""Predict each person's probability of attending each attendance group.

A person's attendance rate for a group and weekday is shrunk towards the rate of their peer group:
people with the same status rank and home/away flag on that weekday. The prediction falls back to
the peer rate if the person has no history, and to the overall rate if they have no peers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.keys import MARK_KEY, MEMBER_KEY, PERSON_KEY, STATUS_KEY, UNIT_KEY
from musterline.models.smoothing import (
    DEFAULT_CUTOFF,
    FULL_WEIGHT,
    recency_weight,
    smoothed_mean,
)
from musterline.operators.groups import attendance_groups, get_units_with_group_names
from musterline.operators.joins import lookup_join
from musterline.operators.registers import (
    PERSON_IN_BLOCK,
    unpack_by_person,
    build_registers,
)
from musterline.operators.statuses import get_person_statuses
from musterline.sources.scratch import materialize
from musterline.sources.tables import Source, Tables, open_tables

PEER_GROUP_KEY = ["peer_group"]
# Prior strength, expressed as a number of full-weight attendance marks.
PRIOR_WEIGHT = 2 * FULL_WEIGHT
SUM_COLUMNS = ("hits", "weight")


@dataclass(frozen=True)
class LikelihoodModel:
    """Fitted attendance model holding weighted per-person totals, peer rates and the overall rate."""

    records: DataFrame
    peer_rates: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, tables: Tables, cutoff: date) -> LikelihoodModel:
        """Fit the model on attendance group marks before ``cutoff`` with a non-null ``present``."""
        weight = recency_weight(cutoff)
        person_totals = materialize(
            _build_examples(
                tables, tables.attendance.where(F.col("meet_date") < cutoff)
            )
            .groupBy(*PERSON_IN_BLOCK, "group_id", "group_name", "weekday")
            .agg(
                F.sum(weight * F.col("present")).alias("hits"),
                F.sum(weight).alias("weight"),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in SUM_COLUMNS]
        peer_totals = materialize(
            _with_peer_group(tables, person_totals)
            .groupBy(PEER_GROUP_KEY)
            .agg(*sum_exprs)
        )
        overall_rate = peer_totals.agg(
            smoothed_mean(*map(F.sum, SUM_COLUMNS), F.lit(0.5), PRIOR_WEIGHT)
        ).first()[0]
        peer_rate = smoothed_mean(
            *map(F.col, SUM_COLUMNS), F.lit(overall_rate), PRIOR_WEIGHT
        )
        return cls(
            person_totals.select(*MEMBER_KEY, "weekday", *SUM_COLUMNS),
            peer_totals.select(*PEER_GROUP_KEY, peer_rate.alias("peer_rate")),
            overall_rate,
        )

    def predict(self, tables: Tables, df: DataFrame) -> DataFrame:
        """Add ``likelihood`` to rows with person and group keys, ``group_name`` and ``weekday``."""
        prior = F.coalesce("peer_rate", F.lit(self.overall_rate))
        return (
            lookup_join(
                _with_peer_group(tables, df), self.peer_rates, PEER_GROUP_KEY, "left"
            )
            .join(self.records, [*MEMBER_KEY, "weekday"], "left")
            .withColumn(
                "likelihood",
                smoothed_mean(*map(F.col, SUM_COLUMNS), prior, PRIOR_WEIGHT),
            )
            .select(*df.columns, "likelihood")
        )


def _build_examples(tables: Tables, marks: DataFrame) -> DataFrame:
    labeled_marks = marks.where(F.col("present").isNotNull())
    registers = build_registers(labeled_marks, attendance_groups(tables, "group_name"))
    return unpack_by_person(
        registers, "meet_date", "group_id", "group_name"
    ).withColumn("weekday", F.dayofweek("meet_date"))


def _with_peer_group(tables: Tables, df: DataFrame) -> DataFrame:
    home_groups = get_units_with_group_names(tables).select(
        *UNIT_KEY, F.col("group_name").alias("home_group_name")
    )
    status_ranks = get_person_statuses(tables).select(*STATUS_KEY, "sort_rank")
    people = lookup_join(
        tables.person.select(*PERSON_KEY, "unit_id", "status_id"),
        home_groups,
        UNIT_KEY,
        "left",
    )
    is_home_group = (
        F.col("group_name").eqNullSafe(F.col("home_group_name")).alias("at_home")
    )
    # A struct makes the join key null-safe, since unknown people and statuses have a null rank.
    return df.join(
        lookup_join(people, status_ranks, STATUS_KEY, "left"), PERSON_KEY, "left"
    ).select(
        *df.columns, F.struct(is_home_group, "sort_rank", "weekday").alias("peer_group")
    )


def learn_attendance_likelihood(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted ``likelihood`` and actual outcome of each labeled mark from ``cutoff`` on.

    Sorting an attendance list by ``likelihood`` ranks actual attendees higher than sorting by status.
    """
    tables = open_tables(spark, source)
    holdout = _build_examples(
        tables, tables.attendance.where(F.col("meet_date") >= cutoff)
    )
    model = LikelihoodModel.fit(tables, cutoff)
    return model.predict(tables, holdout).select(*MARK_KEY, "present", "likelihood")
