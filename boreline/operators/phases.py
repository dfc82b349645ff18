"""Derive each well's drilling time windows from manually entered operations records."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, explode, expr, lit

from boreline.functions.clock import timestamp_ntz_lit
from boreline.modes import MODES, Mode
from boreline.operators.ranking import first_per_group, top_per_group
from boreline.operators.series import aggregate_following, slice_series
from boreline.schemas import HOLE_SECTIONS, MODE_KEY, SECTION_KEY, WELL
from boreline.sources.scratch import checkpoint_snapshot

# Job type and activity code that identify drilling of a well's original, planned hole.
ORIGINAL_DRILLING = "DRILLING - ORIGINAL"
DRILL_ACTIVITY_CODE = "DRILL"

# Sort order of phases within a mode: by section (curve sorts alphabetically before lateral), then by time.
PHASE_ORDER = ("hole_section", "start_ts", "end_ts", "well_name")

# Maps the operations record columns used by the analyses to their internal names.
COLUMN_MAPPING = {
    "wellname": "well_name",
    "wellida": "api",
    "idwell": "idwell",
    "jobtyp": "jobtyp",
    "idrec": "idrec",
    "code1": "hole_section",
    "code2": "code2",
    "code3": "code3",
    "dttmstartactual": "start_ts",
    "dttmendactual": "end_ts",
}


def join_job_phases(header: DataFrame, job: DataFrame, phase: DataFrame) -> DataFrame:
    """Join each phase to its job and well header, and apply :data:`COLUMN_MAPPING`."""
    joined = phase.join(job, expr("idrecparent = idrec")).join(header, "idwell")
    return joined.selectExpr(
        *(f"{source} AS {target}" for source, target in COLUMN_MAPPING.items())
    )


def filter_drill_phases(
    phases: DataFrame, sections: Sequence[str] = HOLE_SECTIONS
) -> DataFrame:
    """Keep the drilling phases of original drilling jobs in the given hole sections."""
    is_drilling = expr(
        f"jobtyp = '{ORIGINAL_DRILLING}' AND code2 = '{DRILL_ACTIVITY_CODE}' AND code3 = '{DRILL_ACTIVITY_CODE}'"
    )
    return phases.where(is_drilling & col("hole_section").isin(*sections))


def join_catalog(
    catalog: DataFrame, phases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join phases to the sensor catalog on ``api``, aliasing the catalog's well name to ``catalog_name``."""
    return catalog.selectExpr(WELL, "api", "well_name AS catalog_name", "spud").join(
        phases, "api", how
    )


def spud_cutoff(days: int = 1) -> Column:
    """Return the earliest plausible phase start time, ``days`` before the well's spud date."""
    return expr(f"spud - INTERVAL '{int(days)}' DAY")


@dataclass(frozen=True)
class PhaseRecords:
    """The sensor ``catalog`` and the drilling ``phases`` from the operations records, with join key ``api``.

    A placeholder API number can match thousands of wells on both sides. The DataFrames are kept separate
    so that phases can be aggregated before the join.
    """

    catalog: DataFrame
    phases: DataFrame

    @classmethod
    def from_tables(
        cls,
        catalog: DataFrame,
        header: DataFrame,
        job: DataFrame,
        phase: DataFrame,
        sections: Sequence[str] = HOLE_SECTIONS,
    ) -> "PhaseRecords":
        return cls(
            catalog, filter_drill_phases(join_job_phases(header, job, phase), sections)
        )


def drill_phases(records: PhaseRecords) -> DataFrame:
    """Join each catalog well to its phases; ``is_stale`` flags phases that start before the spud cutoff."""
    columns = (
        WELL,
        "api",
        "catalog_name",
        "well_name",
        "idrec",
        "hole_section",
        "start_ts",
        "end_ts",
        "spud",
    )
    return join_catalog(records.catalog, records.phases).select(
        *columns, _is_stale("start_ts")
    )


def filter_by_modes(phases: DataFrame, modes: Sequence[Mode]) -> DataFrame:
    """Keep the phases that the modes cover and add ``phase_mode``."""
    mode_by_section = {
        section: mode.name for mode in modes for section in mode.sections
    }
    cases = " ".join(
        f"WHEN '{section}' THEN '{name}'" for section, name in mode_by_section.items()
    )
    filtered = phases.where(col("hole_section").isin(*mode_by_section))
    return filtered.withColumn("phase_mode", expr(f"CASE hole_section {cases} END"))


def drop_stale_phases(
    phases: DataFrame, scope: str = "well", keys: Sequence[str] = MODE_KEY
) -> DataFrame:
    """Drop stale phases (``scope='row'``) or all phases that share a key with one (``scope='well'``)."""
    _validate_choice("scope", scope, ("well", "row"))
    if scope == "row":
        return phases.where("NOT is_stale")
    return phases.join(
        phases.where("is_stale").select(*keys).distinct(), list(keys), "left_anti"
    )


def phase_order() -> list[Column]:
    """Return ascending sort expressions for :data:`PHASE_ORDER`, with nulls last."""
    return [asc_nulls_last(name) for name in PHASE_ORDER]


def first_phase_per_well(records: PhaseRecords) -> DataFrame:
    """Join each catalog well to its first phase in :data:`PHASE_ORDER`."""
    return join_catalog(
        records.catalog, first_per_group(records.phases, ["api"], phase_order())
    )


def summarise_phases(records: PhaseRecords, modes: Sequence[Mode] = MODES) -> DataFrame:
    """Return the first phase's well name and start, and the closing phase's end, per well and mode with phases.

    The closing phase is the first for the intermediate section and the second for curve and lateral.
    ``is_complete`` is true if it exists, and ``is_stale`` is true if any phase of the mode is stale.
    """
    summaries = join_catalog(
        records.catalog, _summarise_by_mode(records.phases, "api", modes)
    )
    return summaries.select(
        *MODE_KEY,
        "well_name",
        "start_ts",
        "end_ts",
        "is_complete",
        _is_stale("least_start"),
    )


def phase_bounds(summaries: DataFrame) -> DataFrame:
    """Return the bounds of complete, non-stale :func:`summarise_phases` rows; ``end_ts`` is null if still drilling."""
    return summaries.where("is_complete AND NOT is_stale").select(
        *MODE_KEY, "well_name", "start_ts", "end_ts"
    )


def close_open_phase(as_of: datetime | None = None) -> Column:
    """Fill a null ``end_ts`` with ``as_of``, which defaults to the current time truncated to seconds."""
    return coalesce(
        "end_ts", timestamp_ntz_lit(as_of or datetime.now().replace(microsecond=0))
    )


def phase_windows(
    records: PhaseRecords,
    modes: Sequence[Mode] = MODES,
    as_of: datetime | None = None,
    scope: str = "well",
    end: str = "closing",
) -> DataFrame:
    """Return one time window per well and mode.

    ``scope='row'`` drops only the stale phases instead of the well, at the cost of checking each phase per well.
    ``end='last'`` extends the window to the latest end of all the mode's phases, for wells whose sections
    were split into multiple phases.
    """
    _validate_choice("scope", scope, ("well", "row"))
    _validate_choice("end", end, ("closing", "last"))
    if scope == "well":
        well_key = "api"
        phases = records.phases
        summaries = summarise_phases(records, modes)
    else:
        well_key = WELL
        phases = drop_stale_phases(drill_phases(records), scope)
        summaries = _summarise_by_mode(phases, WELL, modes).withColumn(
            "is_stale", lit(False)
        )
    windows = phase_bounds(summaries).withColumn("end_ts", close_open_phase(as_of))
    if end == "closing":
        return windows
    latest_ends = (
        filter_by_modes(phases, modes)
        .groupBy(well_key, "phase_mode")
        .agg(F.max(close_open_phase(as_of)).alias("end_ts"))
    )
    ends_per_well = latest_ends.join(records.catalog, well_key).select(
        *MODE_KEY, "end_ts"
    )
    return windows.drop("end_ts").join(ends_per_well, list(MODE_KEY))


def section_windows(records: PhaseRecords, as_of: datetime | None = None) -> DataFrame:
    """Return one window per well and hole section, spanning all its non-stale phases with a start time.

    Spud cutoffs are unioned with phase starts and sorted per API number and section. A running aggregate
    in descending time order then gives each well the aggregates of the phases starting at or after its cutoff.
    """
    agg_funcs = {
        "start_ts": "min",
        "end_ts": "max",
        "is_open": "max",
        "phase_count": "sum",
    }
    keys = ["api", "hole_section"]
    phase_starts = records.phases.where("start_ts IS NOT NULL").selectExpr(
        *keys,
        "start_ts AS time",
        "start_ts",
        "end_ts",
        "end_ts IS NULL AS is_open",
        "1L AS phase_count",
    )
    cutoffs = records.catalog.select(
        WELL,
        "api",
        explode(lit(list(HOLE_SECTIONS))).alias("hole_section"),
        spud_cutoff().alias("time"),
    )
    events = phase_starts.withColumn("end_ts", close_open_phase(as_of)).unionByName(
        cutoffs, allowMissingColumns=True
    )
    aggregates = {
        f"later_{name}": aggregate_following(agg_func, name)
        for name, agg_func in agg_funcs.items()
    }
    year = expr(f"coalesce(year(time), {-(2**31)})")
    series = slice_series(
        checkpoint_snapshot(events.dropna(subset="api")).frame,
        keys,
        ["time", "phase_count"],
        year,
        **aggregates,
    )
    descending = replace(series.slices(), order=("time DESC", "phase_count DESC"))

    def build_reverse_running_expr(name: str, agg_func: str) -> str:
        current_slice = f"{agg_func}({name}) {descending.so_far}"
        later_slices = f"later_{name}"
        merge_template = {
            "min": "least({}, {})",
            "max": "greatest({}, {})",
            "sum": "zeroifnull({}) + zeroifnull({})",
        }[agg_func]
        return f"{merge_template.format(current_slice, later_slices)} AS {name}"

    windows = descending.rows.selectExpr(
        *SECTION_KEY,
        *(
            build_reverse_running_expr(name, agg_func)
            for name, agg_func in agg_funcs.items()
        ),
    )
    return windows.where(f"{WELL} IS NOT NULL AND phase_count > 0")


def _summarise_by_mode(
    phases: DataFrame, well_key: str, modes: Sequence[Mode]
) -> DataFrame:
    """Aggregate phases to one row per ``well_key`` and mode. Only the first few phases per section are needed."""
    max_sections = max(len(mode.sections) for mode in modes)
    group_keys = (
        [well_key, "phase_mode", "hole_section"]
        if max_sections > 1
        else [well_key, "phase_mode"]
    )
    top_phases = top_per_group(
        filter_by_modes(phases, modes), group_keys, phase_order(), max_sections
    )
    sorted_phases = expr(
        "sort_array(collect_list(struct(hole_section, place, well_name, start_ts, end_ts))) AS leading"
    )
    closing_index_cases = " ".join(
        f"WHEN '{mode.name}' THEN {len(mode.sections) - 1}" for mode in modes
    )
    return (
        top_phases.groupBy(well_key, "phase_mode")
        .agg(sorted_phases)
        .selectExpr(
            well_key,
            "phase_mode",
            "leading[0].well_name AS well_name",
            "leading[0].start_ts AS start_ts",
            f"get(leading, CASE phase_mode {closing_index_cases} END).end_ts AS end_ts",
            f"size(leading) > CASE phase_mode {closing_index_cases} END AS is_complete",
            "array_min(leading.start_ts) AS least_start",
        )
    )


def _is_stale(start_col: str) -> Column:
    return coalesce(col(start_col) < spud_cutoff(), lit(False)).alias("is_stale")


def _validate_choice(name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {list(choices)}, got {value!r}")
