"""Joins that broadcast based on measured size and handle skewed keys such as tracks and words.

Spark plans joins from size estimates, which are unreliable after an explode or another join. It would shuffle
the corpus before finding out that the other side is only a few thousand seeds.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.partitioning import repartition_by_keys, task_count
from segue.workspace import materialize, get_measured_size

_DEFAULT_BROADCAST_LIMIT = "64m"
_HASHED_BYTES_PER_TASK = 100 * 2**20


def sized_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that are evenly distributed in ``rows``.

    ``other`` is materialized and measured first. If it is within :func:`get_broadcast_limit`, it is broadcast and
    ``rows`` is not shuffled; otherwise both sides are shuffled for a sort-merge join.
    """
    other = materialize(other)
    return rows.join(
        F.broadcast(other) if fits_broadcast(other) else other.hint("merge"),
        _as_list(on),
        how,
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join like :func:`sized_join`, but handle hot keys in ``rows``; see :class:`SkewedJoinSide`."""
    return SkewedJoinSide(rows, on, costly=costly).join(other, how)


def keyed_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Join a ``lookup`` table with unique keys, like :func:`sized_join` or, given key ``shares``, :func:`skew_join`.

    Unique keys partition evenly. If each partition of a shuffled ``lookup`` fits in memory, a shuffle hash join is
    used, so ``rows`` is neither sorted nor spilled.
    """
    lookup = materialize(lookup)
    fits_in_memory = (
        get_measured_size(lookup).bytes
        <= task_count(lookup.sparkSession) * _HASHED_BYTES_PER_TASK
    )
    strategy = "shuffle_hash" if fits_in_memory else "merge"
    if shares is not None:
        return SkewedJoinSide(rows, on, shares=shares).join(lookup, how, strategy)
    return rows.join(
        lookup.hint("broadcast" if fits_broadcast(lookup) else strategy), on, how
    )


class SkewedJoinSide:
    """The skewed side of a join, where a few keys may account for most rows.

    If the other side is too large to broadcast, the rows are counted by key, and each hot key is salted in
    proportion to its share of the output. Counting reads the rows a second time, so set ``costly`` to checkpoint
    rows that are expensive to recompute. Later joins on the same instance reuse the counts. Counting is skipped
    if ``shares`` is given: the key columns, followed by each key's approximate fraction of the rows.

    The salt is a hash of the whole row, so it is stable across task retries. Rows should have an id or be distinct.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        *,
        costly: bool = False,
        shares: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = _as_list(on)
        self._costly = costly
        self._shares = shares
        self._hot_keys: DataFrame | None = None
        self._salted: DataFrame | None = None

    def join(
        self, other: DataFrame, how: str = "inner", strategy: str = "merge"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join with ``other``; ``strategy`` is the join hint if it is shuffled."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"cannot salt a join of kind {how!r}")
        other = materialize(other)
        if fits_broadcast(other):
            return self._rows.join(F.broadcast(other), self._keys, how)
        if self._salted is None:
            self._salted = self._salt(other)
        salt_values = F.expr("explode(sequence(0L, _salts - 1))")
        replicated = (
            self._with_salt_count(other).withColumn("_salt", salt_values).drop("_salts")
        )
        return self._salted.join(
            replicated.hint(strategy), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _salt(self, other: DataFrame) -> DataFrame:
        """Salt the keys that exceed half the average task load; there are fewer than two such keys per task."""
        rows = materialize(self._rows) if self._costly else self._rows
        shares = (
            self._counted_shares(rows, other)
            if self._shares is None
            else self._shares.toDF(*self._keys, "_share")
        )
        salt_count = F.ceil(F.col("_share") * 2 * task_count(other.sparkSession)).alias(
            "_salts"
        )
        self._hot_keys = materialize(
            shares.select(*self._keys, salt_count).filter("_salts > 1")
        )
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if not re.search(r"\bmap<|\bvariant\b(?!:)", dtype)
        ]
        salt = F.pmod(F.xxhash64(*hashable_columns), "_salts")
        return self._with_salt_count(rows).withColumn("_salt", salt).drop("_salts")

    def _counted_shares(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        tagged_keys = rows.selectExpr(*self._keys, "1 AS _own").union(
            other.selectExpr(*self._keys, "0")
        )
        loads = tagged_keys.groupBy(*self._keys).agg(
            F.expr("sum(_own) * greatest(sum(1 - _own), 1d) AS _load")
        )
        return loads.select(
            *self._keys,
            F.try_divide("_load", loads.agg(F.sum("_load")).scalar()).alias("_share"),
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Null keys never match, but outer and anti joins still shuffle them, so they are salted too.
        hot_keys = self._hot_keys.withColumnsRenamed(
            {key: f"_hot_{key}" for key in self._keys}
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys
        ]
        salt_count = F.coalesce("_salts", F.lit(1)).alias("_salts")
        return df.join(F.broadcast(hot_keys), join_condition, "left").select(
            *df.columns, salt_count
        )


class Resident(SkewedJoinSide):
    """A join side that is reused across iterations, such as the edges of a graph; use it as a context manager.

    The rows are shuffled at most once, after which their partitions stay cached until the context exits.
    Partitions lost with an executor are recomputed from the input rows.
    """

    def __enter__(self) -> "Resident":
        return self

    def __exit__(self, *_: object) -> None:
        if self._salted is not None:
            self._salted.unpersist()

    def _salt(self, other: DataFrame) -> DataFrame:
        keys = [*self._keys, "_salt"]
        partitioned = (
            repartition_by_keys(super()._salt(other), *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        # Populate the cache now, since the planner only knows its partitioning once it is materialized.
        partitioned.count()
        return partitioned


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, or 64 MB if the session does not set it."""
    threshold = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within :func:`get_broadcast_limit`."""
    return get_measured_size(df).bytes <= max(get_broadcast_limit(df.sparkSession), 0)


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
