"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geomarts.plans import (
    incremental,
    loading,
    marts,
    mobility,
    models,
    network,
    places,
    social,
    steps,
    streams,
    zones,
)

PLAN_MODULES = (
    marts,
    steps,
    loading,
    places,
    mobility,
    zones,
    social,
    network,
    incremental,
    streams,
    models,
)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in ``PLAN_MODULES``, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
