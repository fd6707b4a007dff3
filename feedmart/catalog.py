"""Catalog of named queries: the public functions that take ``(spark, data_dir)`` in the packages below."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("jobs", "reports", "quality", "learning", "steps")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, in package order."""
    queries = {}
    for package in (import_module(f"feedmart.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            queries |= {
                name: member
                for name, member in members
                if _is_query(member, module_info.name)
            }
    return queries


def _is_query(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
