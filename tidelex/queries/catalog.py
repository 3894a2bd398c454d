"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame
from tidelex.queries.vessels import details, movement, reporting
from tidelex.queries.vessels import learning as vessel_learning
from tidelex.queries.vessels import upkeep as vessel_upkeep


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the given modules by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = {
    **collect_public_functions(
        reporting, details, movement, vessel_upkeep, vessel_learning
    ),
}
