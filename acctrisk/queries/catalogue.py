"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acctrisk.queries import (
    evaluation,
    features,
    graphs,
    loading,
    models,
    neighbourhoods,
    rankings,
    steps,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        neighbourhoods,
        features,
        models,
        loading,
        rankings,
        evaluation,
        streams,
        graphs,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
