"""Helpers for overriding Spark config, running test cases concurrently and inspecting query plans."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from spokeflow.plans import joins, running


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planned_as_large(spark):
    """Force large-input plans: disable lookup broadcasts and partition coalescing, and lower the skew thresholds."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with (
        settings(spark, large_input_conf),
        patch.multiple(joins, MAX_BROADCAST_ROWS=-1, MAX_ROWS_PER_KEY=5),
        patch.object(running, "HOT_PARTITION_SHARE", 0.05),
    ):
        yield


def run_checks_concurrently(request, check):
    """Run ``check(name)`` for each selected test case that uses the calling fixture, and return the futures by name.

    The checks run concurrently because small Spark jobs leave most cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
