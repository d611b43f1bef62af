"""Every ready-made query by name. Each is a function of a session and a folder of stored tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyline.access import queries as access
from tallyline.intake import queries as intake
from tallyline.plans import queries as plans
from tallyline.text import queries as text
from tallyline.weather import queries as weather


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that the modules define."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(plans, intake, text, access, weather)
