"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    archives,
    audits,
    downloads,
    learning,
    nodes,
    series,
    stations,
    streams,
    tables,
)

PLAN_MODULES = (
    stations,
    downloads,
    nodes,
    archives,
    tables,
    streams,
    audits,
    series,
    learning,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
