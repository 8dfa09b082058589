"""Tests that compare distributed operators, forced to run across many tasks, with brute-force results."""

import hashlib
import random
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterline import Export
from musterline.operators import components
from musterline.operators.components import connected_components
from musterline.operators.digest import ordered_md5
from musterline.operators.joins import fits_broadcast, lookup_join
from musterline.operators.numbering import MAX_ID, with_new_ids, with_row_numbers
from musterline.reports import categories, group_links
from musterline.sources.scratch import materialize
from musterline.statements import load_library_statements
from tests.support import (
    Sample,
    assert_same_table,
    to_multiset,
    to_sorted_rows,
    run_sql,
    settings,
    week,
)


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    df = make_df(
        spark, [(key, n % 7) for n in range(60) for key in (1, 1, n, None)], "key", "a"
    )
    lookup_df = make_df(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "w"), (99, "v")], "key", "b"
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 6400, 1, 64).select((F.col("id") * 0).alias("key"))
    joined_df = lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
    partition_sizes = to_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) > 2


def test_fits_broadcast_respects_threshold(spark):
    lookup_df = materialize(spark.range(20_000))
    assert fits_broadcast(lookup_df.join(lookup_df, "id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not fits_broadcast(lookup_df)


def test_row_numbers_are_consecutive_across_partitions(spark, at_scale):
    choice = random.Random(1).choice
    rows = [
        (choice([5, 5, 5, n % 9]), choice([None, "a", "B", "\U0001f600"]), n)
        for n in range(900)
    ]
    order_by = [F.asc_nulls_last("name"), "id"]
    numbered_df = with_row_numbers(
        make_df(spark, rows, "list", "name", "id"), "position", ["list"], order_by
    )
    expected, row_counts = [], defaultdict(int)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or "", row[2])):
        row_counts[row[0]] += 1
        expected.append((*row, row_counts[row[0]]))
    assert set(to_multiset(numbered_df)) == set(expected)
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize("highest", [-5, 40, MAX_ID - 3])
def test_new_ids_are_consecutive_positive_and_unused(
    spark, tmp_path, at_scale, highest
):
    tables = Export(
        spark, Sample().group(-9, "Choir").member(1, highest).write(tmp_path)
    )
    numbered_df = with_new_ids(spark.range(300), "group_id", tables, ["id"])
    ids = [group_id for _, group_id in to_sorted_rows(numbered_df, "id", "group_id")]
    assert ids == list(range(ids[0], ids[0] + 300))
    assert ids[0] > 0 and highest not in ids


def test_ordered_md5_matches_hashlib_across_partitions_and_batches(spark, at_scale):
    rows = [
        (2 if n % 4 else n % 40, n, "" if n % 11 == 0 else f"é{n}") for n in range(3000)
    ]
    unordered_df = make_df(
        spark, random.Random(1).sample(rows, len(rows)), "tenant_id", "n", "entry"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests = to_sorted_rows(ordered_md5(unordered_df, F.col("entry"), ["n"]))
    entries_by_tenant = defaultdict(list)
    for tenant_id, _, entry in rows:
        entries_by_tenant[tenant_id].append(entry)
    assert digests == [
        (tenant_id, len(entries), hashlib.md5(",".join(entries).encode()).hexdigest())
        for tenant_id, entries in sorted(entries_by_tenant.items())
    ]


@pytest.mark.parametrize("edges_per_task", [60, 400, 10_000])
def test_connected_components_with_and_without_contraction(spark, edges_per_task):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(-150, 150), 300)
    edges = [("path", n, n + 1) for n in range(300)]
    edges += [
        ("tangled path", a, b) for a, b in zip(shuffled_nodes, shuffled_nodes[1:])
    ]
    edges += [("star", 2**62 + 1, n) for n in range(200)]
    edges += [("sparse", *rng.sample(range(400), 2)) for _ in range(220)]

    component_by_node = {}
    for graph, *endpoints in edges:
        merged = set().union(
            *(component_by_node.get((graph, node), {node}) for node in endpoints)
        )
        component_by_node.update({(graph, node): merged for node in merged})
    edges_df = make_df(spark, edges, "graph", "node", "neighbour")
    result_df = connected_components(edges_df, ["graph"], edges_per_task)
    assert to_sorted_rows(result_df) == sorted(
        (*node, min(members)) for node, members in component_by_node.items()
    )


def test_star_graphs_converge_in_two_contractions(spark):
    edges = [(0, node, node % 3) for node in range(3, 3000)]
    edges_df = make_df(spark, edges, "graph", "node", "neighbour")
    with mock.patch.object(
        components, "_delegates", wraps=components._delegates
    ) as contraction_spy:
        result_df = connected_components(edges_df, ["graph"], edges_per_task=0)
    assert to_sorted_rows(result_df) == [(0, node, node % 3) for node in range(3000)]
    assert contraction_spy.call_count == 2


@pytest.mark.parametrize("depth", [5, 6, 35, 250])
def test_category_reports_match_sql_at_any_hierarchy_depth(spark, tmp_path, depth):
    sample = Sample()
    for base_id, top_parent_id in [
        (1000, None),
        (2000, 404),
        (3000, 3000 + depth),
        (4000, 4000),
    ]:
        for level in range(depth + 1):
            sample.category(
                base_id + level,
                str(level),
                base_id + level - 1 if level else top_parent_id,
            )
        sample.group(base_id, "Deep", category=base_id + depth).mark(1, base_id).mark(
            2, base_id
        )
        sample.group(base_id + 1, "High", category=base_id + 1).mark(
            2, base_id + 1
        ).mark(3, base_id + 1)
    source = sample.write(tmp_path)
    for report in (categories.category_paths, categories.category_attendance):
        expected = run_sql(source, load_library_statements()[report.__name__])
        assert_same_table(report(spark, source), expected)


def test_group_overlap_matches_sql_when_person_spans_multiple_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(group_links, "GROUPS_PER_TILE", 4)
    sample = Sample()
    for group_id in range(1, 20):
        sample.group(group_id, "Class")
        for week_index in range(0, 30, group_id % 3 + 1):
            sample.mark(1, group_id, 1, week(week_index))
            sample.mark(group_id % 4 + 2, group_id, 1, week(week_index))
    source = sample.write(tmp_path)
    expected = run_sql(source, load_library_statements()["group_overlap"])
    assert_same_table(group_links.group_overlap(spark, source), expected)
