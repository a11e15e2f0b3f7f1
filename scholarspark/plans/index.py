"""Registry of reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scholarspark.plans import (
    bibliometrics,
    citations,
    counts,
    graphs,
    keywords,
    learning,
    loading,
    network,
    updates,
)

REPORT_MODULES = (
    loading,
    counts,
    graphs,
    network,
    bibliometrics,
    keywords,
    citations,
    updates,
    learning,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in REPORT_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
