"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from boreline.operators.profile import smoothed_traces
from boreline.sources.tables import read_table
from tests.support.plans import get_formatted_plan
from tests.support.rows import sample, make_time_windows, write_parquet_file


def find_sample_scan(plan):
    (scan,) = [node for node in plan.split("\n\n") if "traces.parquet" in node]
    return scan


def test_smoothing_scans_traces_once_despite_extreme_value(spark, tmp_path):
    write_parquet_file(
        tmp_path / "traces.parquet",
        "traces",
        [sample(0, 1, rop=1e30), sample(0, 1, well=2)],
    )
    assert find_sample_scan(
        get_formatted_plan(
            smoothed_traces(
                read_table(spark, tmp_path, "traces"),
                make_time_windows(spark, "cl", 1, 2),
            )
        )
    )
