"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from stockscope.plans import (
    audits,
    bom,
    estimates,
    health,
    history,
    ingestion,
    lists,
    models,
    planning,
    streams,
)

Job = Callable[..., DataFrame]

MODULES = (
    lists,
    health,
    ingestion,
    history,
    audits,
    planning,
    bom,
    estimates,
    models,
    streams,
)


def jobs(modules: Sequence[ModuleType] = MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
