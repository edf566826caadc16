"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barvault.plans import (
    coverage,
    feeds,
    history,
    indexes,
    ingest,
    limits,
    quality,
    research,
    series,
    streams,
)

_MODULES = (
    series,
    history,
    indexes,
    feeds,
    coverage,
    ingest,
    limits,
    quality,
    research,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
