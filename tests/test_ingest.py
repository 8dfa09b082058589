"""Tests for ingesting the attendance export and the people dump."""

from pathlib import Path

from musterline import Export
from musterline.plans import ingest
from musterline.sources.store import TableStore
from tests.odd_tables import TIMES
from tests.support import (
    ANN,
    BEN,
    EARLY_GROUP,
    Sample,
    to_multiset,
    to_sorted_rows,
    make_two_service_sample,
    week,
)


def test_ingest_overwrites_only_date_partitions_in_export(spark, tmp_path, output):
    sample = (
        make_two_service_sample()
        .mark(ANN, 0, None, week(1))
        .mark(999, 999)
        .mark(BEN, 999, 1, week(1))
    )
    for _ in range(3):
        sample.mark(ANN, EARLY_GROUP)
    source = sample.write(tmp_path / "whole")
    for _ in range(2):
        ingest.ingest_attendance(spark, source, output)
        store = TableStore(spark, output)
        assert to_sorted_rows(
            store.read(ingest.LANDED_MARKS), "meet_date", "group_id"
        ) == [
            (week(0), EARLY_GROUP),
            (week(1), 0),
        ]
        assert to_sorted_rows(
            store.read(ingest.QUARANTINED_MARKS), "outcome", "copies"
        ) == [
            ("repeat", 2),
            ("unknown_group", 1),
            ("unknown_person", 1),
        ]
    partition_dirs = {
        Path(folder).name: folder for folder in store.folders(ingest.LANDED_MARKS)
    }
    assert partition_dirs.keys() == {f"meet_date={week(0)}", f"meet_date={week(1)}"}

    ingest.ingest_attendance(
        spark,
        make_two_service_sample().mark(BEN, 0).write(tmp_path / "one_day"),
        output,
    )
    store = TableStore(spark, output)
    landed_rows = to_sorted_rows(
        store.read(ingest.LANDED_MARKS), "meet_date", "person_id"
    )
    assert landed_rows == [(week(0), BEN), (week(1), ANN)]
    assert partition_dirs[f"meet_date={week(1)}"] in store.folders(ingest.LANDED_MARKS)
    assert to_sorted_rows(store.read(ingest.QUARANTINED_MARKS), "outcome") == [
        ("unknown_group",)
    ]


def dumped(person: dict) -> str:
    escapes = str.maketrans({"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"})
    fields = (
        r"\N" if value is None else str(value).translate(escapes)
        for value in person.values()
    )
    return "\t".join(fields) + "\n"


def test_people_dump_round_trips_special_characters(spark, tmp_path, output):
    # Synthetic names: every sequence of three edge-case tokens.
    tokens = ["", *'\\\t\n\rNtn" \ufeff\0', "e\u0301", "NULL"]
    names = [None, *(a + b + c for a in tokens for b in tokens for c in tokens)]
    sample = Sample()
    for i, name in enumerate(names):
        sample.person(i - 9, None, -(2**63), name, names[-i], TIMES[i % len(TIMES)])
    export = Export(spark, sample.write(tmp_path / "source"))
    dump_path = tmp_path / "people.txt"
    dump_path.write_bytes("".join(map(dumped, sample.rows["person"])).encode())
    assert to_multiset(
        ingest.ingest_people_dump(spark, export, str(dump_path), output)
    ) == to_multiset(export.person)
    assert TableStore(spark, output).read(ingest.QUARANTINED_PEOPLE).isEmpty()


def test_malformed_lines_are_quarantined(spark, tmp_path, output):
    # These lines are deliberately corrupted for the test.
    errors_by_line = {
        b"1\t1\tAnn\tLee\t\\N\t\\N\t2026-01-04 10:00:00": None,
        b"2\t1\tAnn": "wrong field count",
        b"": "wrong field count",
        b"\\N\t1\tAnn\tLee\t1\t1\t\\N": "unreadable person_id",
        b"3\t1\tAnn\\x\tLee\t1\t1\t\\N": "unreadable first_name",
        b"4\t1\tAnn\tLee\t1.5\t1\t\\N": "unreadable unit_id",
        b"5\t1\tAnn\tLee\t1\t99999999999999999999\t\\N": "unreadable status_id",
        b"6\t1\tAnn\tLee\t1\t1\t2026-02-30 10:00:00": "unreadable created_at",
        b"7\t1\tA\xffn\tLee\t1\t1\t\\N": "not UTF-8",
    }
    dump_path = tmp_path / "people.txt"
    dump_path.write_bytes(b"\n".join(errors_by_line) + b"\n")
    people_df = ingest.ingest_people_dump(spark, str(tmp_path), str(dump_path), output)
    assert to_sorted_rows(people_df, "person_id") == [(1,)]
    quarantined_df = TableStore(spark, output).read(ingest.QUARANTINED_PEOPLE)
    assert dict(
        to_sorted_rows(quarantined_df.selectExpr("binary(line)", "problem"))
    ) == {line: error for line, error in errors_by_line.items() if error}
