"""Discovery of commands (public functions whose first parameter is ``spark``) and the subset that are jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelfmark import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the commands that read tables from ``input_dir``, keyed by name."""
    return {
        name: command
        for name, command in get_all_commands().items()
        if _get_parameter_names(command)[1] == "input_dir"
    }


def get_all_commands() -> dict[str, Job]:
    """Return all commands by name in module order, including those that read a single file or a job's output."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_command(member)
    }


def _is_command(func: Job) -> bool:
    return not func.__name__.startswith("_") and _get_parameter_names(func)[:1] == [
        "spark"
    ]


def _get_parameter_names(func: Job) -> list[str]:
    return list(inspect.signature(func).parameters)
