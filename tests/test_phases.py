"""Tests for per-well phase and section windows, with hand-computed expected values."""

from datetime import UTC, datetime

import pytest

from boreline.modes import get_modes_by_name
from boreline.operators.phases import (
    PhaseRecords,
    first_phase_per_well,
    phase_windows,
    section_windows,
)
from tests.support.plans import count_join_output_rows
from tests.support.rows import timestamp_at, frame, collect_sorted_tuples

AS_OF = timestamp_at(days=50)

# Maps well ID to (section, start day, end day) per phase. All wells spud on day 0 except well 3, whose spud is null.
PHASES = {
    1: [("INTERMEDIATE", -1, 5), ("CURVE", 6, 7), ("LATERAL", 7, None)],
    2: [
        ("INTERMEDIATE", -1.001, 2),
        ("INTERMEDIATE", 3, 4),
        ("CURVE", 6, 7),
        ("LATERAL", 7, 9),
    ],
    3: [("INTERMEDIATE", -300, 5), ("CURVE", 6, 7)],
    4: [("INTERMEDIATE", None, 1), ("INTERMEDIATE", 2, None), ("INTERMEDIATE", 2, 3)],
    5: [("LATERAL", 1, 20), ("CURVE", 8, 9), ("CURVE", 6, 7)],
    6: [("CURVE", 6, 7), ("CURVE", 7, 8), ("LATERAL", 8, 9), ("LATERAL", -9, -8)],
}


@pytest.fixture(scope="module")
def phases(spark):
    records = [
        (
            f"J{well}",
            section,
            "DRILL",
            "DRILL",
            *(None if day is None else timestamp_at(days=day) for day in days),
        )
        for well, well_phases in PHASES.items()
        for section, *days in well_phases
    ]
    return PhaseRecords.from_tables(
        frame(
            spark,
            [
                (well, f"A{well}", None, None if well == 3 else timestamp_at(), None)
                for well in PHASES
            ],
            "well_info",
        ),
        frame(
            spark,
            [(f"H{well}", f"Well {well}", f"A{well}") for well in PHASES],
            "well_header",
        ),
        frame(
            spark,
            [(f"J{well}", f"H{well}", "DRILLING - ORIGINAL") for well in PHASES],
            "well_job",
        ),
        frame(spark, records, "job_phase"),
    )


def get_window_day_offsets(windows_df, label_col="phase_mode"):
    rows = collect_sorted_tuples(
        windows_df, "well_info_id", label_col, "start_ts", "end_ts"
    )
    return {
        (well, name): ((start - timestamp_at()).days, (end - timestamp_at()).days)
        for well, name, start, end in rows
    }


@pytest.fixture(scope="module")
def windows(phases):
    return get_window_day_offsets(phase_windows(phases, as_of=AS_OF))


def test_phase_starting_exactly_one_day_before_spud_is_not_stale(windows):
    assert windows[1, "int"] == (-1, 5)


def test_phase_is_not_stale_when_spud_is_null(windows):
    assert windows[3, "int"] == (-300, 5)


def test_stale_phase_excludes_well_from_affected_mode_only(windows):
    assert (2, "int") not in windows
    assert windows[2, "cl"] == (6, 9)


def test_staleness_check_includes_phases_beyond_first_two(windows):
    assert (6, "cl") not in windows


def test_open_phase_ends_at_as_of(windows):
    assert windows[1, "cl"] == (6, 50)


def test_selects_earliest_phase_with_nulls_last(windows):
    assert windows[4, "int"] == (2, 3)


def test_curve_lateral_window_requires_and_ends_with_second_phase(windows):
    assert windows[5, "cl"] == (6, 9)
    assert (3, "cl") not in windows


def test_lenient_windows_skip_stale_phases_and_use_latest_end(phases):
    lenient_windows = get_window_day_offsets(
        phase_windows(phases, as_of=AS_OF, scope="row", end="last")
    )
    assert (
        lenient_windows[2, "int"],
        lenient_windows[5, "cl"],
        lenient_windows[6, "cl"],
    ) == ((3, 4), (6, 20), (6, 9))


def test_section_windows_span_all_non_stale_phases(phases):
    sections = get_window_day_offsets(section_windows(phases, AS_OF), "hole_section")
    assert (
        sections[2, "INTERMEDIATE"],
        sections[4, "INTERMEDIATE"],
        sections[5, "CURVE"],
    ) == ((3, 4), (2, 50), (6, 9))


@pytest.mark.parametrize(
    "resolve", [phase_windows, section_windows, first_phase_per_well]
)
def test_shared_placeholder_api_number_does_not_cause_join_explosion(spark, resolve):
    wells_df = spark.range(20_000).selectExpr(
        "id", "'0' AS api", "timestampadd(MINUTE, id, timestamp_ntz'2024') AS time"
    )
    catalog_df = wells_df.selectExpr(
        "id AS well_info_id",
        "api",
        "'TBD' AS well_name",
        "time - INTERVAL 20 DAYS AS spud",
    )
    phases = wells_df.selectExpr(
        "api",
        "'TBD' well_name",
        "'INTERMEDIATE' hole_section",
        "time start_ts",
        "time end_ts",
    )
    counts_df = resolve(PhaseRecords(catalog_df, phases)).groupBy("start_ts").count()
    assert 0 < count_join_output_rows(counts_df) <= 5 * 20_000
    assert collect_sorted_tuples(counts_df) == [(timestamp_at(), 20_000)]


def test_open_phase_end_defaults_to_current_time(phases):
    started_at = datetime.now().replace(microsecond=0)
    (end_ts,) = (
        phase_windows(phases)
        .where("well_info_id = 1 AND phase_mode = 'cl'")
        .select("end_ts")
        .first()
    )
    assert started_at <= end_ts <= datetime.now() and end_ts.microsecond == 0


@pytest.mark.parametrize(
    "options",
    [{"scope": "job"}, {"end": "first"}, {"as_of": AS_OF.replace(tzinfo=UTC)}],
)
def test_rejects_invalid_options(phases, options):
    with pytest.raises(ValueError):
        phase_windows(phases, **options)


@pytest.mark.parametrize("names", [[], ["int", "vertical"], "lateral"])
def test_rejects_invalid_modes(names):
    with pytest.raises(ValueError, match="modes must be"):
        get_modes_by_name(names)
