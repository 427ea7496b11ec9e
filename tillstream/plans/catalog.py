"""Registry of the predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import (
    history,
    ingest,
    live,
    messages,
    predictions,
    publishing,
    reports,
    search,
    totals,
)

_JOB_MODULES = (
    ingest,
    live,
    messages,
    publishing,
    history,
    totals,
    search,
    reports,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
