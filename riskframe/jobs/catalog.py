"""Job registry used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.jobs import (
    attributions,
    deliveries,
    encoding,
    evaluation,
    explanations,
    modelling,
    monitoring,
    preparation,
    selection,
    streams,
    thresholds,
)

_JOB_MODULES = (
    deliveries,
    preparation,
    encoding,
    selection,
    modelling,
    evaluation,
    thresholds,
    explanations,
    attributions,
    monitoring,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name, in model lifecycle order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
