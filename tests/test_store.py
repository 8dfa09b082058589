"""Tests for atomic table store writes and export schema validation."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterline import Export
from musterline.errors import (
    ConcurrentWriteError,
    ExportValidationError,
    JobPreconditionError,
)
from musterline.operators.scopes import Partitioning, Scope
from musterline.sources.scratch import materialize
from musterline.sources.store import TableStore
from musterline.sources.warehouse import UNIT_MARKS, open_warehouse
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    Sample,
    to_sorted_rows,
    stopped_at,
    make_two_service_sample,
)


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


@pytest.fixture
def pairs(spark):
    def make_df(*rows):
        values = ", ".join(map(repr, rows))
        return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(id, word)")

    return make_df


def test_tables_and_notes_persist_after_reopen(spark, store, pairs):
    with store.transaction():
        store.write("words", pairs((1, "a")))
        store.note("progress", {"step": 2})
    reopened = TableStore(spark, store.folder)
    assert to_sorted_rows(reopened.read("words")) == [(1, "a")]
    assert (reopened.notes, reopened.version) == ({"progress": {"step": 2}}, 1)


def test_failed_write_rolls_back_transaction(spark, store, pairs):
    store.write("first", pairs((1, "old")))
    with stopped_at("second"), store.transaction():
        store.write("first", pairs((1, "new")))
        store.write("second", pairs((2, "new")))
        store.note("done", True)
    for reader in (store, TableStore(spark, store.folder)):
        assert to_sorted_rows(reader.read("first")) == [(1, "old")]
        assert "second" not in reader
        assert reader.notes == {}


def test_stale_writer_raises_concurrent_write_error(spark, store, pairs):
    stale_store = TableStore(spark, store.folder)
    store.write("words", pairs((1, "fast")))
    with pytest.raises(ConcurrentWriteError):
        stale_store.write("words", pairs((1, "slow")))
    assert to_sorted_rows(stale_store.read("words")) == [(1, "fast")]


def replace(store, df, vacated=None):
    keys = (df if vacated is None else df.union(vacated)).select("id").distinct()
    store.replace("words", df, Scope(keys, Partitioning("parity", "id % 2", "int")))


def test_replace_preserves_partition_rows_outside_scope(store, pairs):
    replace(store, pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    replace(store, pairs((1, "e")), vacated=pairs((2, "")))
    assert to_sorted_rows(store.read("words")) == [(1, "e"), (3, "d")]
    replace(store, pairs((2, "g"), (4, "h")))
    store.append("words", pairs((4, "i")))
    assert to_sorted_rows(store.read("words")) == [
        (1, "e"),
        (2, "g"),
        (3, "d"),
        (4, "h"),
        (4, "i"),
    ]


def test_repeated_replace_rewrites_only_affected_partition(spark, store, pairs):
    store.write("words", pairs((1, "a"), (2, "b")))
    replace(store, pairs((3, "c")))
    snapshot = store.read("words")
    initial_dirs = store.folders("words")
    for i in range(5):
        replace(store, pairs((2, str(i))))
        assert store.folders("words")[:-1] == initial_dirs
    assert to_sorted_rows(spark.read.parquet(store.folders("words")[-1])) == [(2, "4")]
    assert to_sorted_rows(TableStore(spark, store.folder).read("words")) == [
        (1, "a"),
        (2, "4"),
        (3, "c"),
    ]
    assert to_sorted_rows(snapshot) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(store.unlisted_folders()) == 4


def test_copied_table_files_stay_referenced_after_source_overwrite(store, pairs):
    store.write("words", pairs((1, "a")))
    store.copy("words", "kept")
    store.write("words", pairs((1, "b")))
    [superseded_dir] = store.folders("words")
    store.write("words", pairs((1, "c")))
    assert store.unlisted_folders() == [f"file:{superseded_dir}"]
    assert to_sorted_rows(store.read("kept")) == [(1, "a")]


def test_append_widens_column_type(store, pairs):
    store.write("words", pairs((1, "a")))
    store.append("words", pairs((2**40, "b")))
    assert to_sorted_rows(store.read("words")) == [(1, "a"), (2**40, "b")]


def test_reading_missing_table_raises(store):
    with pytest.raises(JobPreconditionError, match="no table words"):
        store.read("words")


def test_warehouse_falls_back_to_source_for_unwritten_rows(spark, tmp_path, output):
    source = (
        make_two_service_sample()
        .mark(ANN, EARLY_GROUP)
        .mark(ANN, 0)
        .mark(BEN, 0)
        .write(tmp_path)
    )
    warehouse = open_warehouse(spark, source, output)
    before = warehouse.tables()
    warehouse.write(UNIT_MARKS, warehouse.read(UNIT_MARKS).where(f"person_id = {BEN}"))
    marks = to_sorted_rows(warehouse.tables().attendance, "person_id", "group_id")
    assert marks == [(ANN, EARLY_GROUP), (BEN, 0)]
    assert before.attendance.count() == 3


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"unit_id": ["1"], "tenant_id": [1]}), tmp_path / "unit.parquet"
    )
    with pytest.raises(
        ExportValidationError,
        match="unit_id is string, not bigint.*unit_name is missing",
    ):
        Export(spark, str(tmp_path)).unit.count()


def test_compatible_partitioned_dataset_is_read_with_declared_schema(spark, tmp_path):
    created_at = datetime(2026, 1, 4, 12)
    columns = {
        "created_at": pa.array([created_at], pa.timestamp("us", "UTC")),
        "remark": ["not declared"],
        "status_id": pa.array([3], pa.int8()),
        "group_id": pa.array([2], pa.int32()),
        "person_id": [ANN],
        "tenant_id": [1],
    }
    pq.write_to_dataset(
        pa.table(columns), tmp_path / "membership.parquet", ["tenant_id"]
    )
    membership = Export(spark, str(tmp_path)).membership
    assert to_sorted_rows(membership) == [(ANN, 1, 2, 3, created_at)]


def test_rejects_nulls_in_required_columns(spark, tmp_path):
    export = Export(
        spark, Sample().group_count(None, 5, date(2026, 1, 4)).write(tmp_path)
    )
    export.check_required_values("unit", "attendance")
    with pytest.raises(ExportValidationError, match="group_headcount"):
        export.check_required_values("unit", "group_headcount")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(Path(checkpoint_dir).name in file for file in files)
