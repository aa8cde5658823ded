"""Shared job utilities for running independent tasks concurrently and reporting run results."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("atrium")

MAX_PARALLEL_PARTS = 8

# Matches credentials that an error message may leak from a URL or connection string.
_SECRET_PATTERN = re.compile(
    r"(?i)((?:password|pwd|secret|token|key)=)(?:\{[^}]*\}|[^\s;&]+)|(://[^\s/:@]*:)[^\s/@]+(?=@)"
)


@dataclass(frozen=True)
class RunReport:
    """A run's summary metrics, failed tasks and on-demand breakdown by folder, mall or source.

    ``nothing_worked`` is true if the run completed but all of its tasks failed. ``outcomes`` summarizes
    the processing outcomes of the inputs; see :func:`atrium.operators.totals.count_outcomes`.
    """

    figures: Mapping[str, Any]
    failures: Mapping[str, str] = field(default_factory=dict)
    breakdown: Callable[[], DataFrame] | None = None
    nothing_worked: bool = False
    outcomes: DataFrame | None = None


@dataclass(frozen=True)
class Outcome:
    """The return value or error of a single task, with its duration."""

    value: Any
    error: str | None
    seconds: float


def log_report(job_name: str, report: RunReport) -> RunReport:
    """Log a job's metrics and failures, and return the report unchanged."""
    log.info("%s: %s", job_name, dict(report.figures))
    for task_name, error in report.failures.items():
        log.warning("%s: %s failed: %s", job_name, task_name, error)
    return report


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first error, if any."""
    with ThreadPoolExecutor(MAX_PARALLEL_PARTS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def run_isolated(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]
) -> dict[str, Outcome]:
    """Like :func:`run_concurrently`, but record failures instead of raising, and return every task's outcome."""
    outcomes = run_concurrently(
        spark, *(lambda task=task: try_run(task) for task in tasks.values())
    )
    return dict(zip(tasks, outcomes, strict=True))


def try_run(task: Callable[[], Any]) -> Outcome:
    """Run and time a task, capturing any exception as a one-line error message."""
    start_time = time.monotonic()
    try:
        return Outcome(task(), None, time.monotonic() - start_time)
    except Exception as error:
        log.debug("part failed", exc_info=True)
        return Outcome(None, describe(error), time.monotonic() - start_time)


def describe(error: Exception) -> str:
    """Summarize an exception's cause in one line, with credentials redacted."""
    if isinstance(error, Py4JJavaError):
        causes = [error.java_exception]
        while cause := causes[-1].getCause():
            causes.append(cause)
        # SparkException wrappers only say that a job failed, so report the first specific cause and the root cause.
        specific_causes = [
            cause
            for cause in causes
            if cause.getClass().getSimpleName() != "SparkException"
        ] or causes
        messages = dict.fromkeys([specific_causes[0].toString(), causes[-1].toString()])
    else:
        messages = [f"{type(error).__name__}: {str(error).strip()}"]
    return redact_secrets(
        "; caused by ".join(message.partition("\n")[0] for message in messages)
    )


def redact_secrets(text: str) -> str:
    return _SECRET_PATTERN.sub(r"\1\2***", text)


def successful_results(outcomes: Mapping[str, Outcome]) -> dict[str, Any]:
    return {
        name: outcome.value
        for name, outcome in outcomes.items()
        if outcome.error is None
    }


def failures(outcomes: Mapping[str, Outcome]) -> dict[str, str]:
    return {
        name: outcome.error
        for name, outcome in outcomes.items()
        if outcome.error is not None
    }
