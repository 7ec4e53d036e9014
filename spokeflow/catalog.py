"""Registry of built-in jobs. Each takes a session and a directory of Parquet tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "reports",
    "operators",
    "maintenance",
    "quality",
    "analytics",
    "spatial",
    "network",
    "sketches",
    "models",
    "streaming",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``spokeflow.<area>.jobs``, keyed by name."""
    module = import_module(f"spokeflow.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
