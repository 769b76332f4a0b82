"""All jobs and analyses, exposed as functions that take a session and an input folder and return a DataFrame.

Queries that publish write to a new store under the session's shared folder and return the data
read back from it. To choose the output folder, call `wayleave.jobs` or `wayleave.streaming`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayleave.queries import (
    changes,
    compensation,
    estimates,
    geometry,
    households,
    planning,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            compensation,
            geometry,
            quality,
            households,
            planning,
            changes,
            streams,
            estimates,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
