"""Expose functions named ``run_JOB(spark, ...)`` as CLI subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from pricelake.session import build_session


def run_command(
    program: str,
    description: str,
    jobs: Sequence[Callable[..., None]],
    options: Mapping[str, dict],
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run the job selected by ``argv``. ``options`` maps parameter names to argparse kwargs."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **options[param.name],
            )
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    args.pop("job")(spark or build_session(), **args)
