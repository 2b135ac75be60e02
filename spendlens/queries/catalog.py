"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlens.queries import (
    corrections,
    dashboard,
    data_quality,
    ingestion,
    learning,
    members,
    records,
    risk,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingestion,
        records,
        data_quality,
        risk,
        dashboard,
        members,
        corrections,
        streams,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
