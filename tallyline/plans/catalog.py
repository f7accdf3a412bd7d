"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import (
    custom,
    estimates,
    feed,
    merges,
    models,
    parsing,
    reports,
    stock,
    streams,
    vocabulary,
    windows,
    words,
)

_MODULES = (
    parsing,
    reports,
    windows,
    custom,
    stock,
    feed,
    words,
    vocabulary,
    merges,
    streams,
    estimates,
    models,
)


@dataclass(frozen=True)
class NamedQuery:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: NamedQuery(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
