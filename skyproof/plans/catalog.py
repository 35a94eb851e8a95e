"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyproof import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``jobs`` modules that take ``data_dir`` and return a DataFrame."""
    package_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}.jobs")
        for name in package_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    is_candidate = (
        "data_dir" in signature.parameters and not function.__name__.startswith("_")
    )
    return is_candidate and signature.return_annotation is DataFrame
