"""Analysis modes for two parts of a well: the intermediate section, and curve plus lateral."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Mode:
    """Analysis configuration for one part of a well.

    A mode's window spans as many phases as it has ``sections``. ``channels`` are profiled, in
    this order, over the drilling samples whose differential pressure is above ``min_diff_press``.
    """

    name: str
    sections: tuple[str, ...]
    channels: tuple[str, ...]
    min_diff_press: float | None = None


INTERMEDIATE = Mode(
    "int", sections=("INTERMEDIATE",), channels=("wt_on_bit", "rotary", "rop")
)
CURVE_LATERAL = Mode(
    "cl",
    sections=("CURVE", "LATERAL"),
    channels=(
        "wt_on_bit",
        "rotary",
        "diff_press",
        "pressure",
        "pump_rate",
        "ctor",
        "rop",
    ),
    min_diff_press=100.0,
)
MODES = (INTERMEDIATE, CURVE_LATERAL)


def get_modes_by_name(names: Iterable[str]) -> tuple[Mode, ...]:
    """Look up modes by name, raising ``ValueError`` if a name is unknown or none is given."""
    requested = {names} if isinstance(names, str) else set(names)
    valid_names = [mode.name for mode in MODES]
    if not requested or not requested.issubset(valid_names):
        raise ValueError(
            f"modes must be one or more of {valid_names}, got {sorted(requested, key=str)}"
        )
    return tuple(mode for mode in MODES if mode.name in requested)
