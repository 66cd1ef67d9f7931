"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from tonnecast.operators.selection import Measure
from tonnecast.plans import (
    arima,
    automatic,
    baselines,
    cycle,
    experiments,
    exploration,
    features,
    ingestion,
    maintenance,
    networks,
    probabilistic,
    products,
    regression,
    scripts,
    stored_panel,
    submissions,
    validation,
)
from tonnecast.plans.inputs import WithPanel
from tonnecast.session import get_session
from tonnecast.sources.catalog import register_table, unique_name
from tonnecast.streaming import deliveries, sales

_MODULES = (
    ingestion,
    maintenance,
    stored_panel,
    scripts,
    exploration,
    products,
    features,
    baselines,
    validation,
    regression,
    arima,
    automatic,
    probabilistic,
    cycle,
    networks,
    experiments,
    submissions,
    deliveries,
    sales,
)

# argparse settings by type annotation. Parameters of other types are not exposed and keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    str | Measure: {},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[int] | None: {"nargs": "+", "type": int},
}


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonnecast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _, source_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(source_param.name)
        for param in params:
            if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                flag = "--" + param.name.replace("_", "-")
                kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
                subparser.add_argument(
                    flag, default=param.default, help="default: %(default)s", **kwargs
                )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        if (
            job.__module__.startswith("tonnecast.plans.")
            and source_param.name == "data_dir"
        ):
            subparser.add_argument(
                "--panel",
                help="the name or folder of a stored panel, to use in place of the sales",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonnecast").setLevel(logging.INFO)
    spark = get_session()
    if panel := options.pop("panel", None):
        table_name = unique_name("panel") if "/" in panel else panel
        if table_name != panel:
            register_table(spark, table_name, panel)
        options["data_dir"] = WithPanel(options["data_dir"], table_name)
    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()
