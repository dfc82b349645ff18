"""Tests for the command-line interface and its query catalog."""

import json
from datetime import datetime

import pytest

from boreline.cli import build_parser, main


def test_parser_omits_unset_options_and_defaults_as_of_to_none():
    options = vars(
        build_parser().parse_args(
            ["intermediate_best_footage", "--data", "in", "--lag-rows", "60"]
        )
    )
    assert (options["lag_rows"], options["as_of"]) == ([60], None)
    options = vars(
        build_parser().parse_args(
            ["intermediate_best_footage", "--data", "in", "--as-of", "2024-03-01"]
        )
    )
    assert "lag_rows" not in options and options["as_of"] == datetime(2024, 3, 1)


@pytest.mark.parametrize(
    "arguments",
    [
        ["bha_performance_report", "--data", "in", "--hole-sizes", "small", "12.25"],
        ["well_analysis_run", "--data", "in", "--modes", "vertical"],
        ["selected_well_profile", "--data", "in", "--well-id", "7.5"],
        ["rig_state_hours", "--data", "in", "--limit", "5"],
        ["rig_state_hours"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_reads_source_config_file_and_does_not_overwrite_saved_output(spark, tmp_path):
    (tmp_path / "runs.csv").write_text("hole_size,bha_id,well_uid\n8.5,a,u\n")
    source_config = {"format": "csv", "options": {"path": str(tmp_path / "runs.csv")}}
    (tmp_path / "sources.json").write_text(json.dumps({"bha": source_config}))
    arguments = [
        "scan_relational",
        "--sources",
        f"{tmp_path}/sources.json",
        "--save",
        f"{tmp_path}/out",
    ]
    main([*arguments, "--save-format", "csv"], spark)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(arguments, spark)
    assert [part_file.read_text() for part_file in tmp_path.glob("out/*.csv")] == [
        "bha_id,well_uid,hole_size\na,u,8.5\n"
    ]
