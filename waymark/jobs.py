"""Job registry. A job is a public function in a job module that takes `(spark, source, ...)`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from waymark import models, plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = {
    name: job
    for package in (plans, streaming, models)
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, job in discover_jobs(import_module(module_info.name)).items()
}
