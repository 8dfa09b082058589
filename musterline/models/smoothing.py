"""Shared helpers for predictive models: training cutoff, time decay and shrinkage towards a prior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF = date(2026, 3, 1)
HALF_LIFE_DAYS = 56
# Weights are integers, so their sums do not depend on Spark's aggregation order.
FULL_WEIGHT = 1024


def recency_weight(cutoff: date) -> Column:
    """Return a weight that decays exponentially with ``meet_date`` age, or null from ``cutoff`` on."""
    age_days = F.date_diff(F.lit(cutoff), "meet_date")
    return F.when(
        age_days > 0, F.floor(F.pow(0.5, age_days / HALF_LIFE_DAYS) * FULL_WEIGHT) + 1
    )


def smoothed_mean(
    weighted_sum: Column, total_weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Return a weighted mean shrunk towards ``prior``, with less shrinkage as ``total_weight`` grows.

    Null sums are treated as no observations.
    """
    return (F.zeroifnull(weighted_sum) + prior * prior_weight) / (
        F.zeroifnull(total_weight) + prior_weight
    )
