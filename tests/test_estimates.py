"""Validate sketches against exact results and models against held-out meetings."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterline import Export
from musterline.models.likelihood import learn_attendance_likelihood
from musterline.models.meetings import (
    forecast_group_attendance,
    impute_missing_headcounts,
)
from musterline.models.segments import cluster_attendance_patterns, weighted_kmeans
from musterline.reports.sketches import (
    approx_distinct_attenders,
    approx_extras_quantiles,
)
from tests.support import (
    run_statement,
    to_multiset,
    to_sorted_rows,
    run_partial_statement,
)

CUTOFF = date(2026, 3, 1)
EXPORTS = ["small_export", "medium_export"]

ESTIMATE_CASES = {
    learn_attendance_likelihood: ("held_out_marks", "likelihood BETWEEN 0 AND 1"),
    impute_missing_headcounts: ("meetings_with_counts", "estimate BETWEEN 0 AND 1e12"),
    forecast_group_attendance: ("held_out_meetings", "forecast BETWEEN 0 AND 1e12"),
    cluster_attendance_patterns: ("attendance_shares", "segment BETWEEN 0 AND 3"),
}


@pytest.mark.parametrize("model", ESTIMATE_CASES)
def test_every_row_has_estimate_in_valid_range(spark, odd_export, at_scale, model):
    statement, range_check = ESTIMATE_CASES[model]
    expected = run_partial_statement(odd_export, "models", statement)
    result = (
        model(spark, odd_export).withColumn("is_sound", F.expr(range_check)).toArrow()
    )
    assert to_multiset(result, *expected.column_names) == to_multiset(expected)
    assert set(to_multiset(result, "is_sound")) == {(True,)}


@pytest.mark.parametrize("export", EXPORTS)
def test_likelihoods_outperform_base_rate(spark, request, export):
    export_dir = request.getfixturevalue(export)
    predictions = learn_attendance_likelihood(spark, export_dir).toPandas()
    base_rate_sql = (
        f"SELECT avg(present) FROM attendance_group_marks WHERE meet_date < '{CUTOFF}'"
    )
    [(base_rate,)] = to_sorted_rows(run_statement(export_dir, base_rate_sql))
    brier_score = ((predictions.likelihood - predictions.present) ** 2).mean()
    assert brier_score <= 0.8 * ((base_rate - predictions.present) ** 2).mean()


@pytest.mark.parametrize("export", EXPORTS)
def test_imputed_headcounts_outperform_present_count_baseline(spark, request, export):
    predictions = impute_missing_headcounts(
        spark, request.getfixturevalue(export)
    ).toPandas()
    predictions = predictions[predictions.meet_date >= CUTOFF].dropna()
    mae = (predictions.estimate - predictions.counted).abs().mean()
    assert mae <= 0.95 * (predictions.total_present - predictions.counted).abs().mean()


@pytest.mark.parametrize("export", EXPORTS)
def test_forecasts_outperform_last_meeting_baseline(spark, request, export):
    predictions = forecast_group_attendance(
        spark, request.getfixturevalue(export)
    ).toPandas()
    mae = (predictions.forecast - predictions.total_present).abs().mean()
    assert mae <= 0.9 * (predictions.baseline - predictions.total_present).abs().mean()


@pytest.mark.parametrize(
    ("model", "table", "column", "altered", "outcome"),
    [
        (
            learn_attendance_likelihood,
            "attendance",
            "present",
            "1 - present",
            "present",
        ),
        (
            forecast_group_attendance,
            "attendance",
            "person_id",
            "present",
            "total_present",
        ),
        (
            impute_missing_headcounts,
            "group_headcount",
            "headcount",
            "headcount * 3",
            "counted",
        ),
    ],
)
def test_no_data_leakage_from_holdout_period(
    spark, small_export, model, table, column, altered, outcome
):
    export = Export(spark, small_export)
    perturbed_col = F.expr(f"if(meet_date >= '{CUTOFF}', {altered}, {column})")
    perturbed_export = export.replacing(
        **{table: export[table].withColumn(column, perturbed_col)}
    )
    assert to_multiset(model(spark, perturbed_export).drop(outcome)) == to_multiset(
        model(spark, export).drop(outcome)
    )


@pytest.mark.parametrize("export", EXPORTS)
def test_segments_are_compact_ordered_and_consistent(spark, request, export):
    assignments = cluster_attendance_patterns(
        spark, request.getfixturevalue(export)
    ).toPandas()
    shares = assignments[["home_share", "away_share"]]
    centroids = shares.groupby(assignments.segment).mean()
    assert list(centroids.sort_values(["home_share", "away_share"]).index) == [
        0,
        1,
        2,
        3,
    ]
    assert (
        assignments.groupby(["home_share", "away_share"]).segment.nunique().max() == 1
    )
    inertia = (
        ((shares - shares.groupby(assignments.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 4


def test_kmeans_handles_fewer_points_than_clusters():
    points = np.array([[0.9, 0.0], [0.1, 0.5]])
    assert weighted_kmeans(points, np.array([3.0, 1.0]), 4).tolist() == [1, 0]


@pytest.mark.parametrize("export", ["odd_export", "medium_export"])
def test_approx_distinct_attenders_are_close_to_exact_counts(spark, request, export):
    export_dir = request.getfixturevalue(export)
    exact_rows = to_sorted_rows(
        run_partial_statement(export_dir, "reports", "exact_distinct_attenders")
    )
    estimates = to_sorted_rows(approx_distinct_attenders(spark, export_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    for (*_, estimate), (*_, count) in zip(estimates, exact_rows):
        assert estimate == pytest.approx(count, rel=0.05, abs=1)


@pytest.mark.parametrize("export", ["odd_export", "medium_export"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, export):
    export_dir = request.getfixturevalue(export)
    exact_rows = run_partial_statement(
        export_dir, "reports", "sorted_extras"
    ).to_pylist()
    extras_by_date = {row["meet_date"]: row["extras"] for row in exact_rows}
    rows = to_sorted_rows(approx_extras_quantiles(spark, export_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(extras)) for day, extras in extras_by_date.items()
    )
    for day, count, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                rank
                for rank, value in enumerate(extras_by_date[day], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )
