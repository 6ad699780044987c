"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seriesmart.plans import (
    audits,
    ingestion,
    maintenance,
    marts,
    modelling,
    reports,
    scenarios,
    steps,
)
from seriesmart.streaming import jobs as streams

_MODULES = (
    ingestion,
    scenarios,
    marts,
    audits,
    maintenance,
    reports,
    modelling,
    streams,
    steps,
)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
