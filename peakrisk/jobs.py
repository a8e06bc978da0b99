"""Job registry and metrics logging."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from peakrisk.storage import Location, save

log = logging.getLogger("peakrisk")

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function(spark, source, *, options)`` as a CLI subcommand with the same name."""
    JOBS[function.__name__] = function
    return function


def log_stage_metrics(stage: str, **figures: object) -> None:
    """Log metrics for a completed stage. Handlers can read the raw values from the record's ``figures`` attribute."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", stage, message, extra={"stage": stage, "figures": figures})


def report_rejected_rows(name: str, rejected_df: DataFrame, root: Location) -> int:
    """Write rejected rows to ``reports/NAME``, log a warning if there are any, and return the row count."""
    report_dir = root / f"reports/{name}"
    count = save(rejected_df, report_dir).count()
    if count:
        log.warning("%s: %d, listed in %s", name, count, report_dir)
    return count


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a step fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
