"""Explicit partitioning for stages that produce far more rows than they read."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_TASK = 500_000

VALUES_PER_SHARD = 3_000_000

# A stage's task count is capped by whichever of these limits allows more tasks.
_MAX_WAVES, _MAX_TASKS = 16, 2000


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = configured or spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(configured or 0), spark.sparkContext.defaultParallelism)


def max_task_count(spark: SparkSession) -> int:
    """Return the maximum number of tasks a stage may be split into to avoid spilling."""
    return max(task_count(spark) * _MAX_WAVES, _MAX_TASKS)


def shard_count(spark: SparkSession, n_values: float) -> int:
    """Return the number of shards for ``n_values`` values, so that each shard can be processed in memory."""
    return max(
        math.ceil(n_values / VALUES_PER_SHARD), spark.sparkContext.defaultParallelism
    )


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by the zero-based shard id in column ``lane``, distributing the shards evenly across tasks."""
    return df.repartitionById(
        min(n_shards, max_task_count(df.sparkSession)), "lane"
    ).groupBy("lane")


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, grows_to: float = 0
) -> DataFrame:
    """Hash-partition into :func:`task_count` partitions, or more if the estimated row count ``grows_to`` is large.

    Adaptive query execution sizes a stage by its input bytes, so it would assign too few tasks to a stage that
    expands each row into thousands. No value of ``keys`` may account for an unbounded share of the rows. If no
    keys are given, the whole row is hashed.
    """
    n_tasks = task_count(df.sparkSession)
    waves = min(
        math.ceil(grows_to / (n_tasks * _ROWS_PER_TASK)),
        max_task_count(df.sparkSession) // n_tasks,
    )
    return df.repartition(n_tasks * max(waves, 1), *(keys or [F.xxhash64(*df.columns)]))
