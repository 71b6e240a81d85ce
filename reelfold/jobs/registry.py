"""Job discovery by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelfold import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job subpackages whose first parameter is `spark`."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        if module.__package__ == jobs.__name__:
            continue
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]:
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
