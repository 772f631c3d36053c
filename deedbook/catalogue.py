"""Registry of built-in queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans.loading",
    "plans.extracts",
    "plans.identity",
    "plans.upkeep",
    "plans.quality",
    "plans.market",
    "plans.estimates",
    "plans.steps",
    "streaming",
    "models",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"deedbook.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
