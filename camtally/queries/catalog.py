"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from camtally.queries import (
    dashboard,
    duplicates,
    estimates,
    files,
    layers,
    locations,
    monitoring,
    ranking,
    skew,
    streams,
)


def get_queries() -> dict[str, Callable]:
    """Return all query functions by name. Each takes a SparkSession and a data directory."""
    batch_modules = (
        ranking,
        files,
        duplicates,
        skew,
        locations,
        dashboard,
        monitoring,
        layers,
        estimates,
    )
    return get_public_functions(*batch_modules, streams)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules` by name, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
