"""Catalog of built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "waymarts.plans.marts",
    "waymarts.plans.ingest",
    "waymarts.plans.incremental",
    "waymarts.plans.mobility",
    "waymarts.plans.zones",
    "waymarts.plans.social",
    "waymarts.plans.models",
    "waymarts.streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, folder)`` functions of each ``queries`` module, keyed by name."""
    modules = [importlib.import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether a ``<name>.sql`` reference file exists."""
    return name in _load_sql_files()


def build_reference_sql(name: str, log: str = "event_log") -> str:
    """Build a single DuckDB statement that evaluates ``<name>.sql`` over the input tables.

    Each file declares its dependencies in a ``-- uses:`` line, and they are inlined as CTEs.
    An entry ``a of b`` evaluates ``a`` with the file ``b`` as its event log, in a CTE named
    ``a_of_b``.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if " of " in cte_name:
            ctes[cte_name.replace(" ", "_")] = (
                build_reference_sql(*cte_name.split(" of ")) + "\n"
            )
            return
        sql = _load_sql_files()[log if cte_name == "event_log" else cte_name]
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
