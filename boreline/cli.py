"""Non-interactive command-line interface: ``python -m boreline <query> --data <folder>``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from boreline.plans.catalog import all_queries
from boreline.session import build_session
from boreline.sources.csv import write_csv
from boreline.sources.tables import Source

_TIME_ARG_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}

# Each subcommand exposes only the options that match its query's parameter names.
_OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "the job keeps its files in a subfolder of this (default: scratch space)",
    },
    "as_of": {
        **_TIME_ARG_KWARGS,
        "default": None,
        "help": "the time at which open phases are cut off (default: now)",
    },
    "modes": {
        "nargs": "+",
        "choices": ["int", "cl"],
        "help": "intermediate section, curve and lateral, or both",
    },
    "well_id": {"type": int, "help": "the well's id in the sensor catalog"},
    "well_ids": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these wells (default: all)",
    },
    "lag_rows": {
        "type": int,
        "nargs": "+",
        "metavar": "N",
        "help": "how many samples make a day",
    },
    "hole_sizes": {
        "type": float,
        "nargs": 2,
        "metavar": ("LOW", "HIGH"),
        "help": "strict bounds in inches",
    },
    "limit": {"type": int, "help": "how many of the latest runs to take"},
    "max_bins": {
        "type": int,
        "metavar": "N",
        "help": "leave out, and name, wells with more bins (default: keep all)",
    },
    "rehearse_stop": {
        "action": "store_true",
        "default": False,
        "help": "stop the second run once and restart it",
    },
    "size": {"type": int, "help": "how many samples to draw per well and activity"},
    "seed": {"type": int, "help": "the seed of the draw"},
    "train_before": {**_TIME_ARG_KWARGS, "help": "learn from samples before this time"},
    "updated_from": {
        **_TIME_ARG_KWARGS,
        "help": "score the wells edited from this time on",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per predefined query."""
    parser = argparse.ArgumentParser(
        prog="boreline", description="Drilling analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(all_queries().items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="a folder with <table>.parquet for each table",
        )
        input_group.add_argument(
            "--sources",
            dest="data",
            type=read_sources,
            metavar="FILE",
            help="a JSON file of sources",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder, not showing it",
        )
        subparser.add_argument(
            "--save-format", choices=["parquet", "csv"], default="parquet"
        )
        for parameter in inspect.signature(query).parameters:
            if parameter in _OPTIONS:
                arg_kwargs = {"default": argparse.SUPPRESS, **_OPTIONS[parameter]}
                subparser.add_argument(f"--{parameter.replace('_', '-')}", **arg_kwargs)
    return parser


def read_sources(path: str) -> dict[str, Source]:
    """Load source configs from JSON: ``{"<table>": {"format": ..., "options": {...}, "renames": {...}}}``."""
    return {
        table: Source(**fields)
        for table, fields in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    file_format = options.pop("save_format")
    result = query(spark or build_session(), **options)
    if output_path is None:
        result.show(truncate=False)
    elif file_format == "csv":
        write_csv(result, output_path, mode="errorifexists")
    else:
        result.write.parquet(output_path)
