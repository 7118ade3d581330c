"""Predefined analyses, each a function ``(spark, data_dir) -> DataFrame`` over a warehouse folder.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries. The queries
follow the definitions literally and share no code with the plans; the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordprior.plans import (
    corpus,
    evaluation,
    insight,
    maintenance,
    prediction,
    streams,
    training,
    tuning,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    training,
    prediction,
    evaluation,
    tuning,
    insight,
    maintenance,
    streams,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
