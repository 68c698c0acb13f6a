"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablecensus.plans.discovery import jobs as discovery
from tablecensus.plans.fleet import jobs as fleet
from tablecensus.plans.history import jobs as history
from tablecensus.plans.learning import jobs as learning
from tablecensus.plans.profiling import jobs as profiling
from tablecensus.plans.staging import jobs as staging
from tablecensus.streaming import jobs as streaming

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (fleet, staging, history, profiling, discovery, learning, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
