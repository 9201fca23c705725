"""Discover the named queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from limnoflow.plans import (
    evaluation,
    fitting,
    ingestion,
    live,
    metrics,
    monitoring,
    publishing,
    steps,
    summaries,
)

Query = Callable[..., DataFrame]

TOPICS = (
    publishing,
    ingestion,
    metrics,
    monitoring,
    summaries,
    evaluation,
    fitting,
    live,
    steps,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return the named queries in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topic modules, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
