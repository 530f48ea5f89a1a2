"""Job discovery for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("curul.plans", "curul.analytics", "curul.models", "curul.streaming")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first two parameters are ``spark`` and ``source``."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return jobs
