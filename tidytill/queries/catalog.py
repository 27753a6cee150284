"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidytill.queries import (
    audits,
    matching,
    predictions,
    products,
    profiles,
    runs,
    sales,
    steps,
    storage,
    streams,
    upkeep,
)

_MODULES = (
    runs,
    sales,
    profiles,
    steps,
    products,
    matching,
    audits,
    storage,
    upkeep,
    streams,
    predictions,
)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if the query can be expressed in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def options(self) -> dict[str, datetime | str | None]:
        """The query's optional arguments with their defaults."""
        parameters = list(inspect.signature(self.run).parameters.values())
        return {parameter.name: parameter.default for parameter in parameters[2:]}


def all_queries() -> dict[str, Query]:
    """Return a :class:`Query` for every public function in the query modules, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
