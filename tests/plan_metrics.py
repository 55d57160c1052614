"""What the exchanges of an executed plan have written."""

from __future__ import annotations

from contextlib import contextmanager


@contextmanager
def fixed_plans(spark):
    """Plans stay as they are while they run, so that their numbers can be read."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def shuffled(plan, metric):
    """The sum of a metric over all exchanges of ``plan``: 'shuffleRecordsWritten' or 'dataSize'."""
    own = plan.metrics().get(metric) if "ShuffleExchange" in plan.getClass().getName() else None
    children = plan.children()
    return (own.get().value() if own else 0) + sum(shuffled(children.apply(i), metric) for i in range(children.size()))
