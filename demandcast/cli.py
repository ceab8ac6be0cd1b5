"""Command-line interface: ``python -m demandcast <plan> --data DIR [--output DIR]``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.trees import ForestSettings
from demandcast.plans import (
    correlation,
    dashboard,
    evaluation,
    exploration,
    features,
    forecasting,
    planning,
    products,
    sales,
    stock,
    streams,
)
from demandcast.sources.files import write_table
from demandcast.streaming.runtime import Pace

PLAN_MODULES = (
    sales,
    exploration,
    correlation,
    features,
    forecasting,
    evaluation,
    dashboard,
    planning,
    products,
    stock,
    streams,
)

# Maps plan parameters to CLI options. If an option is omitted, the plan's default applies.
_OPTIONS = {
    "sales_path": (
        "--sales",
        str,
        "sales that another job has stored, to use instead of the data folder's",
    ),
    "training_path": (
        "--training",
        str,
        "stored training run to report on, instead of the data folder's forecasts",
    ),
    "model_path": ("--model", str, "saved model to use instead of fitting one"),
    "forecaster_path": (
        "--forecaster",
        str,
        "saved forecaster to score with; with --sales, --data is not needed",
    ),
    "buckets": (
        "--buckets",
        int,
        "number of buckets of series in which a new table is stored",
    ),
    "forest": (
        "--trees",
        lambda trees: ForestSettings(trees=int(trees)),
        "number of trees in a forest that is fitted",
    ),
    "cutoff": (
        "--cutoff",
        datetime.date.fromisoformat,
        "first day that is held out from training, as YYYY-MM-DD",
    ),
    "origin": (
        "--origin",
        datetime.date.fromisoformat,
        "last day whose sales the forecast knows, as YYYY-MM-DD",
    ),
    "bins": ("--bins", int, "number of bins of the histogram"),
    "top": ("--top", int, "number of model inputs to list"),
}


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    plans: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, deriving its options from the plan's signature."""
    parser = argparse.ArgumentParser(
        "demandcast", description="Demand forecasting and sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="plans", metavar="PLAN", required=True)
    for name, plan in plans.items():
        summary = inspect.getdoc(plan).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(plan=plan)
        _add_options(subparser, set(inspect.signature(plan).parameters))
    return parser


def main(
    argv: Sequence[str] | None = None,
    plans: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run a plan, then show its first rows or save the full result. Exit with a non-zero status on failure."""
    arguments = vars(build_parser(plans or get_available_plans()).parse_args(argv))
    plan = arguments.pop("plan")
    save_path = arguments.pop("save")
    if "interval" in arguments:
        arguments["pace"] = Pace(arguments.pop("interval"), arguments.pop("max_files"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"demandcast {plan.__name__}").getOrCreate()
    result = plan(spark, **arguments)
    if save_path:
        write_table(result, save_path)
    else:
        result.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, parameters: set[str]) -> None:
    source_group = parser.add_mutually_exclusive_group(
        required="forecaster_path" not in parameters
    )
    source_group.add_argument(
        "--data", dest="data_dir", help="folder that holds the input tables"
    )
    if "features_path" in parameters:
        source_group.add_argument(
            "--features",
            dest="features_path",
            help="stored feature table to start from instead",
        )
    if "output_dir" in parameters:
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for what the job stores",
        )
    if "series" in parameters:
        parser.add_argument(
            "--series", help="the one series to keep; all of them if omitted"
        )
    for name, (flag, arg_type, help_text) in _OPTIONS.items():
        if name in parameters:
            parser.add_argument(
                flag,
                dest=name,
                type=arg_type,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    if "keep_positions" in parameters:
        parser.add_argument(
            "--keep-positions",
            action="store_true",
            help="extend the stored dictionary, if any",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--interval",
            help="keep running, and look for new files this often, e.g. '1 minute'",
        )
        parser.add_argument(
            "--max-files", type=int, help="most files to take into one micro-batch"
        )
    parser.add_argument(
        "--save",
        help="new folder for the result, as Parquet unless it ends in .csv or .json",
    )
