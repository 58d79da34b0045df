"""Command-line interface: ``python -m riskloom <command> <input folder> [--output FOLDER]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.plans import (
    accounts,
    common,
    evaluation,
    fitting,
    preparation,
    scorecards,
    serving,
    sheets,
    streams,
    studies,
    training,
)
from riskloom.schema import FEATURE_SETS
from riskloom.session import build_session

_MODULES = (
    sheets,
    accounts,
    preparation,
    scorecards,
    fitting,
    training,
    studies,
    evaluation,
    serving,
    streams,
)

# Maps each optional command parameter to its CLI flag and argparse keyword arguments.
_OPTIONS = {
    "model_dir": (
        "--model",
        {"help": "a trained model to use instead of the served one"},
    ),
    "stages": (
        "--stages",
        {
            "nargs": "+",
            "choices": common.STAGES,
            "help": "what to run; by default both",
        },
    ),
    "feature_set": (
        "--feature-set",
        {"type": int, "choices": FEATURE_SETS, "help": "the only set to work on"},
    ),
    "deliveries": (
        "--deliveries",
        {"help": "a Parquet table of file_name and delivered_at"},
    ),
    "val_percent": (
        "--val-percent",
        {"type": int, "help": "the validation split's share"},
    ),
    "test_percent": ("--test-percent", {"type": int, "help": "the test split's share"}),
    "seed": ("--seed", {"type": int, "help": "the seed of the split"}),
    "seeds": ("--seeds", {"type": int, "nargs": "+", "help": "the seeds to try"}),
    "shares": (
        "--shares",
        {
            "type": int,
            "nargs": 2,
            "action": "append",
            "help": "validation and test percent",
        },
    ),
    "label_column": ("--label-column", {"help": "the column that holds the outcome"}),
    "n_draws": (
        "--draws",
        {"type": int, "help": "how many scorecards each outer fold tries"},
    ),
    "space": (
        "--space",
        {
            "type": json.loads,
            "help": "a JSON object with the values of each scorecard setting",
        },
    ),
    "outer_folds": (
        "--outer-folds",
        {"type": int, "help": "the number of outer folds"},
    ),
    "inner_folds": (
        "--inner-folds",
        {"type": int, "help": "the number of inner folds"},
    ),
    "objective": ("--objective", {"help": "accuracy, precision, recall or f1"}),
    "objectives": (
        "--objectives",
        {"nargs": "+", "help": "some of accuracy, precision, recall and f1"},
    ),
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``riskloom.plans`` functions that require only a SparkSession and an input directory."""
    commands = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required in (["spark", "data_dir"], ["spark", "csv_dir"]):
                    commands[name] = function
    return commands


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    command = discover_commands()[args.command]
    parameters = inspect.signature(command).parameters
    kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    result_df = command(build_session(args.master), args.input, **kwargs)
    if args.output_dir and "output_dir" not in parameters:
        result_df = storage.write_table(result_df, f"{args.output_dir}/{args.command}")
    result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-card default risk on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input", help="the folder of input tables")
        subparser.add_argument(
            "--output", dest="output_dir", help="the folder to write to"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many result rows to print"
        )
        for parameter in filter(
            _OPTIONS.__contains__, inspect.signature(function).parameters
        ):
            flag, kwargs = _OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **kwargs)
    return parser
