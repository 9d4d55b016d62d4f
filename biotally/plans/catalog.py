"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from biotally.plans import (
    cpu,
    end_to_end,
    harvest,
    ingest,
    live,
    maintenance,
    messages,
    reports,
    saved_reports,
    species,
    taxonomy,
    traffic,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    end_to_end,
    harvest,
    ingest,
    reports,
    saved_reports,
    traffic,
    messages,
    species,
    taxonomy,
    maintenance,
    live,
    cpu,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Job) -> bool:
    """Return whether the job writes files or tables in addition to returning its result."""
    return "output_dir" in inspect.signature(job).parameters
