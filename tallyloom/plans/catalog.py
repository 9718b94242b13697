"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyloom.plans import (
    audits,
    diagnostics,
    exports,
    forecasts,
    images,
    league,
    matches,
    models,
    passes,
    players,
    sales,
    sensors,
    squads,
    streams,
)

_FOOTBALL_TOPICS = (league, matches, passes, players, squads, audits)
TOPICS = (
    *_FOOTBALL_TOPICS,
    sales,
    images,
    exports,
    sensors,
    models,
    diagnostics,
    forecasts,
    streams,
)


def all_queries(
    modules: Sequence[ModuleType] = TOPICS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
