"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statecourse.plans import (
    activity,
    columns,
    experiments,
    ingest,
    models,
    shares,
    sleep,
    streams,
    summaries,
    tables,
    timecourses,
    upkeep,
)

_TOPIC_MODULES = (
    ingest,
    tables,
    columns,
    summaries,
    timecourses,
    shares,
    sleep,
    activity,
    experiments,
    upkeep,
    streams,
    models,
)


@dataclass(frozen=True)
class Plan:
    """A named analysis and its optional reference SQL query."""

    name: str
    topic: str
    summary: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_plans() -> dict[str, Plan]:
    """Return a plan for each public function in the topic modules, keyed by name in definition order."""
    return {
        name: Plan(
            name,
            module.__name__.rpartition(".")[2],
            inspect.getdoc(member).splitlines()[0],
            member,
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
