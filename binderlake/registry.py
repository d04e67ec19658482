"""Discover plans and look them up by name, for the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from binderlake import plans, streaming

Plan = Callable[..., DataFrame]


@cache
def all_plans() -> dict[str, Plan]:
    """Find the public functions in the plan packages that require only a session and source and return a DataFrame."""
    plans_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_plan(function)
                ):
                    plans_by_name[name] = function
    return plans_by_name


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required in (["spark", "source"], ["spark", "data_dir"])
        and signature.return_annotation == "DataFrame"
    )
