"""Discover the jobs that run over a directory of input tables, so they can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sync",
    "plans",
    "encoders",
    "loads",
    "audits",
    "maintenance",
    "insights",
    "retrieval",
    "learning",
    "streaming",
)


def folder_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions of each ``queries`` module, by name."""
    return {
        name: function
        for package in _PACKAGES
        for name, function in vars(
            import_module(f"tastesync.{package}.queries")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
