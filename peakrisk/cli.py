"""Command-line interface: ``peakrisk JOB SOURCE [options]``. Options map to the job's keyword-only arguments."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Mapping, Sequence

from peakrisk import models, plans, streaming
from peakrisk.errors import DataError
from peakrisk.jobs import JOBS, Job, log
from peakrisk.session import create_cluster_session


def all_jobs() -> dict[str, Job]:
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def _add_cli_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = "--" + param.name.replace("_", "-")
    arg_type, *_ = typing.get_args(param.annotation) or (param.annotation,)
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        help_text = None if param.default is None else "default: %(default)s"
        parser.add_argument(flag, type=arg_type, default=param.default, help=help_text)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peakrisk", description="Run one job on a source folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder of landed files, input tables or published tables"
        )
        subparser.add_argument(
            "--save-as",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_cli_argument(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a single job. Return exit code 1 if its input is missing or fails a data quality check."""
    options = vars(build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(
            create_cluster_session(f"peakrisk {job.__name__}"), source, **options
        )
    except DataError as error:
        log.error("%s", error)
        return 1
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(truncate=False)
    return 0
