"""Two-stage sketch aggregation, so that no single task reads a sketch from every input partition."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TASKS_PER_GROUP = 512


def task_group() -> Column:
    """Return an extra grouping key for partial aggregation. The grouping does not affect final sketch accuracy."""
    return expr(f"spark_partition_id() div {TASKS_PER_GROUP}")
