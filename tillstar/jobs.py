"""Discover jobs: public functions that require only ``(spark, source)`` and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "reports",
    "quality",
    "matching",
    "incremental",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by ``<package>.<function>``."""
    return {
        f"{package}.{name}": member
        for package in PACKAGES
        for module in _iter_modules(package)
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def get_job_settings(job: Job) -> dict[str, Any]:
    """Return the job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _iter_modules(package: str) -> Iterator[ModuleType]:
    parent = import_module(f"tillstar.{package}")
    for module_info in pkgutil.iter_modules(parent.__path__):
        yield import_module(f"{parent.__name__}.{module_info.name}")


def _is_job(member: object, module: ModuleType) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module.__name__:
        return False
    signature = inspect.signature(member)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not member.__name__.startswith("_")
        and required_params == ["spark", "source"]
        and signature.return_annotation in (DataFrame, "DataFrame")
    )
