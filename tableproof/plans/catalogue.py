"""Plan discovery and reference SQL lookup by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tableproof import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans(package: ModuleType = plans) -> dict[str, Plan]:
    """Return all plans in a package, keyed by function name."""
    plans_by_name = {}
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_public = inspect.isfunction(member) and not name.startswith("_")
            if is_public and list(inspect.signature(member).parameters) == [
                "spark",
                "sf_dir",
            ]:
                plans_by_name[name] = member
    return plans_by_name


def has_sql(name: str) -> bool:
    """Return whether a `.sql` file with this name exists."""
    return name in _sql_files()


def expected_sql(name: str) -> str:
    """Load a DuckDB reference query, expanding each `{{other}}` to the query in `other.sql`."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])}\n)", template
    )


@cache
def _sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(plans.__path__[0]).rglob("*.sql")}
