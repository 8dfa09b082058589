"""Fingerprints depend only on the set of distinct entries and reflect any change to it."""

from datetime import datetime

from musterline import Export
from musterline.reports.changes import membership_fingerprint, people_fingerprint
from tests.support import Sample, to_multiset, to_sorted_rows, run_partial_statement


def test_counts_distinct_entries(spark, odd_export):
    people_df = people_fingerprint(spark, odd_export).drop("fingerprint")
    assert to_multiset(people_df) == to_multiset(
        run_partial_statement(odd_export, "reports", "people_entry_counts")
    )
    memberships_df = membership_fingerprint(spark, odd_export).drop("fingerprint")
    assert to_multiset(memberships_df) == to_multiset(
        run_partial_statement(odd_export, "reports", "membership_entry_counts")
    )


def test_fingerprints_ignore_row_order_duplicates_and_partitioning(spark, odd_export):
    export = Export(spark, odd_export)
    shuffled_export = export.replacing(
        person=export.person.repartition(5),
        membership=export.membership.union(export.membership).repartition(7),
        custom_field_value=export.custom_field_value.distinct().orderBy("option_id"),
    )
    for fingerprint_fn in (people_fingerprint, membership_fingerprint):
        assert to_multiset(fingerprint_fn(spark, shuffled_export)) == to_multiset(
            fingerprint_fn(spark, export)
        )


def test_distinct_membership_sets_have_distinct_fingerprints(spark, tmp_path):
    noon = datetime(2026, 1, 4, 12)
    variants = [
        [(1, 0, 3, None)],
        [(1, 2, 3, None)],
        [(2, 1, 3, None)],
        [(1, 2, 0, None)],
        [(1, 2, None, None)],
        [(1, 2, None, datetime(1970, 1, 1))],
        [(1, 2, 3, noon)],
        [(1, 2, 3, noon.replace(microsecond=1))],
        [(1, 2, 3, None), (4, 2, 5, None)],
        [(1, 2, 5, None), (4, 2, 3, None)],
    ]
    sample = Sample()
    for sample.tenant, rows in enumerate([*variants, variants[-1]]):
        for row in rows:
            sample.member(*row)
    result = to_sorted_rows(membership_fingerprint(spark, sample.write(tmp_path)))
    fingerprints = [fingerprint for *_, fingerprint in result]
    assert len(set(fingerprints) - {None}) == len(variants)
    assert fingerprints[-1] == fingerprints[-2]


def test_null_and_empty_options_have_different_fingerprints(spark, tmp_path):
    results = []
    for i, option_value in enumerate([None, ""]):
        sample = Sample().person(1).field(2).option(3, 2, option_value).value(1, 99, 3)
        results.append(
            to_multiset(people_fingerprint(spark, sample.write(tmp_path / str(i))))
        )
    assert not results[0] & results[1]
