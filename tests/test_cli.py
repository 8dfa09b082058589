"""Tests for the command-line interface."""

import json

import pytest

from musterline import Rules, StatusMap, catalog
from musterline.cli import main
from tests.support import (
    ANN,
    EARLY_GROUP,
    Sample,
    to_sorted_rows,
    make_two_service_sample,
    week,
)


@pytest.mark.parametrize("name", catalog.ALL)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--input" in capsys.readouterr().out


def test_job_requires_output_or_rehearse_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--input", "somewhere"])
    assert "--output --rehearse" in capsys.readouterr().err


def test_report_reads_job_output_with_custom_rules(spark, tmp_path, output, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"group_suffix": " Roll"}))
    source = Sample().unit(1, "Early").write(tmp_path / "source")
    common_args = ["--input", source, "--output", output, "--rules", str(rules_path)]
    assert main(["create_attendance_groups", *common_args]) == 0
    capsys.readouterr()
    for command in (
        ["list_attendance_groups"],
        ["read_table", "--table", "unit_group_map"],
    ):
        assert main([*command, *common_args]) == 0
        assert "Early Roll" in capsys.readouterr().out


def test_parameters_become_options_and_results_can_be_saved(spark, tmp_path, output):
    source = (
        make_two_service_sample().mark(ANN, EARLY_GROUP, 0, week(2)).write(tmp_path)
    )
    assert (
        main(
            ["absence_streaks", "--input", source, "--min-days", "1", "--save", output]
        )
        == 0
    )
    assert to_sorted_rows(spark.read.parquet(output), "person_id", "first_absent") == [
        (ANN, week(2))
    ]


def test_truncated_result_suggests_save_option(spark, tmp_path, capsys):
    sample = Sample()
    for sample.tenant in range(25):
        sample.person(ANN)
    assert main(["person_count", "--input", sample.write(tmp_path)]) == 0
    assert "25 rows; use --save" in capsys.readouterr().out


def test_failed_precondition_returns_nonzero_exit_code(spark, tmp_path, output, caplog):
    assert (
        main(["undo_rollup", "--input", Sample().write(tmp_path), "--output", output])
        == 1
    )
    assert "no safety copy" in caplog.text


def test_rules_are_parsed_from_json():
    rules_json = '{"nominated_groups": ["Youth"], "status_map": {"by_rank": {"3": "A"}, "default": "B"}}'
    assert Rules.from_json(rules_json) == Rules(
        nominated_groups=("Youth",), status_map=StatusMap({3: "A"}, "B")
    )
