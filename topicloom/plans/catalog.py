"""Registry of runnable plans by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from topicloom.plans import (
    calls,
    groups,
    learning,
    maintenance,
    mining,
    phases,
    replies,
    requests,
    streams,
    taxonomy,
    vocabulary,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    calls,
    requests,
    replies,
    vocabulary,
    groups,
    taxonomy,
    phases,
    mining,
    maintenance,
    streams,
    learning,
)


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that require only ``(spark, source)`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_plan(function)
    }
