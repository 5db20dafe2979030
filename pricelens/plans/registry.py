"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricelens import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions taking `(spark, data_dir, settings)` in all `jobs` and `steps` modules, by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith((".jobs", ".steps")):
            continue
        for name, function in vars(importlib.import_module(module.name)).items():
            is_public_function = (
                inspect.isfunction(function)
                and function.__module__ == module.name
                and name[0] != "_"
            )
            if is_public_function and list(inspect.signature(function).parameters)[
                :3
            ] == ["spark", "data_dir", "settings"]:
                jobs[name] = function
    return jobs
