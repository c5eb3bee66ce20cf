"""All jobs by name, for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.plans import (
    analytics,
    api,
    enrichment,
    handoffs,
    ingest,
    learning,
    ledger,
    loading,
    refresh,
    registry,
    staging,
    streams,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    analytics,
    ledger,
    staging,
    registry,
    enrichment,
    api,
    ingest,
    loading,
    handoffs,
    refresh,
    streams,
    learning,
)

JOBS: dict[str, Job] = {
    name: job
    for area in _JOB_MODULES
    for name, job in vars(area).items()
    if inspect.isfunction(job)
    and job.__module__ == area.__name__
    and not name.startswith("_")
}


def get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def get_jobs_without_required_options() -> dict[str, Job]:
    """The jobs that run on a session and a data folder alone."""
    return {
        name: job
        for name, job in JOBS.items()
        if all(it.default is not it.empty for it in get_job_options(job))
    }
