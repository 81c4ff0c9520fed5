"""Aggregation, blending and filtering of score tables.

Every signal produces *votes*: rows ``(pid, track_uri, weight)`` in which a query-track pair may repeat. Votes with
the same weight for many tracks may instead be packed as ``(pid, track_uris, weight)``; they are exploded only in
the stage that aggregates them. *Scores* are votes with one row per pair.

A signal with too many votes to shuffle uses :func:`partition_by_track`, and the others are co-partitioned with it.
"""

import math
import operator
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.weights import EXACT_DECIMAL_TYPE
from segue.operators.entries import memberships, explode_tracks
from segue.operators.joins import sized_join, union_all
from segue.operators.partitioning import repartition_by_keys
from segue.operators.ranking import top_tracks

_INTEGER_DIGITS = 32

_partition_size_hints: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def partition_by_track(df: DataFrame, n_scores: int) -> DataFrame:
    """Partition by ``track_uri``, sized for about ``n_scores`` scores; data already partitioned this way is not shuffled.

    The number of rows per query and track must be bounded.
    """
    partitioned = repartition_by_keys(df, "track_uri", grows_to=n_scores)
    _partition_size_hints[partitioned] = n_scores
    return partitioned


def get_partition_size_hint(*dfs: DataFrame) -> int:
    """Return the largest ``n_scores`` that :func:`partition_by_track` recorded for any of ``dfs``, or 0 if none."""
    return max(_partition_size_hints.get(df, 0) for df in dfs)


def filter_valid_votes(votes: DataFrame) -> DataFrame:
    """Keep votes with a non-null ``pid``, ``track_uri`` and ``weight``; intended for external input."""
    return votes.select("pid", "track_uri", "weight").filter(
        "pid IS NOT NULL AND track_uri IS NOT NULL AND weight IS NOT NULL"
    )


def weight_columns(votes: DataFrame) -> list[str]:
    """Return the weight column names: ``weight``, plus ``exact_weight`` if a decimal accompanies the double."""
    return [name for name in ("weight", "exact_weight") if name in votes.columns]


def tally(votes: DataFrame) -> DataFrame:
    """Sum votes into scores."""
    return (
        _explode_votes(votes)
        .groupBy("pid", "track_uri")
        .agg(*(F.sum(name).alias(name) for name in weight_columns(votes)))
    )


def to_exact_votes(df: DataFrame) -> DataFrame:
    """Cast the most precise weight of a stored or external table to decimal and apply :func:`filter_valid_votes`."""
    votes = filter_valid_votes(
        df.withColumn("weight", F.col(weight_columns(df)[-1]).cast(EXACT_DECIMAL_TYPE))
    )
    return _match_track_partitioning(votes, df)


def aggregate_signals(signals: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per query and track, with a score column per signal that is null where it has no votes.

    All signals share one aggregation, because joining their score tables would shuffle each of them twice.
    """

    def select_packed(name: str, votes: DataFrame) -> DataFrame:
        tracks_expr = (
            "track_uris"
            if "track_uris" in votes.columns
            else "array(track_uri) AS track_uris"
        )
        return votes.selectExpr("pid", tracks_expr, f"weight AS `{name}`")

    def select_exploded(name: str, votes: DataFrame) -> DataFrame:
        return _explode_votes(votes).selectExpr(
            "pid", "track_uri", f"weight AS `{name}`"
        )

    if n_scores := get_partition_size_hint(*signals.values()):
        all_votes = union_all(
            partition_by_track(select_exploded(name, votes), n_scores)
            for name, votes in signals.items()
        )
    else:
        all_votes = explode_tracks(
            union_all(select_packed(name, votes) for name, votes in signals.items())
        )
    return all_votes.groupBy("pid", "track_uri").agg(
        *(F.sum(name).alias(name) for name in signals)
    )


def aggregate_unseen_signals(
    signals: Mapping[str, DataFrame], queries: DataFrame
) -> DataFrame:
    """Run :func:`aggregate_signals` and exclude each query's seed tracks, which are flagged in the same aggregation."""
    seed_flags = queries.selectExpr(
        "pid", "tracks.track_uri AS track_uris", "1 AS weight"
    )
    return (
        aggregate_signals({**signals, "_vetoes": seed_flags})
        .filter("_vetoes IS NULL")
        .drop("_vetoes")
    )


def exclude_seeds(scores: DataFrame, queries: DataFrame) -> DataFrame:
    """Drop rows whose track is already in the query with the same ``pid``."""
    return sized_join(scores, memberships(queries), ["pid", "track_uri"], "anti")


class Blend:
    """A weighted sum of signal columns, each divided by its own divisor.

    The coefficients are scaled to a common denominator, so ranking needs no division and ties are exact. Values are
    never rounded: the job fails if a total multiplied by that denominator exceeds 32 digits. Learned divisors should
    therefore be limited to a few digits.
    """

    def __init__(self, divisors: Mapping[str, float | Fraction]):
        coefficients = {
            name: 1 / Fraction(str(divisor)) for name, divisor in divisors.items()
        }
        self._denominator = math.lcm(
            *(coefficient.denominator for coefficient in coefficients.values())
        )
        self._multipliers = {
            name: int(coefficient * self._denominator)
            for name, coefficient in coefficients.items()
        }
        if max(map(abs, self._multipliers.values())) >= 10**_INTEGER_DIGITS:
            raise ValueError(
                f"these divisors have too many digits to be blended exactly: {dict(divisors)}"
            )

    @property
    def points(self) -> Column:
        """The blended score multiplied by the common denominator, used to rank candidates."""
        terms = (
            f"nvl2(`{name}`, CAST(`{name}` AS {EXACT_DECIMAL_TYPE}) * {multiplier}BD, 0)"
            for name, multiplier in self._multipliers.items()
        )
        # With ANSI mode disabled, an overflow would silently produce null.
        return F.coalesce(
            F.expr(" + ".join(terms)).cast(EXACT_DECIMAL_TYPE),
            F.raise_error("a blended weight is out of range"),
        )

    @property
    def weight(self) -> Column:
        """The blended score, computed from the ``points`` column."""
        return F.col("points").cast("double") / float(self._denominator)

    @property
    def applies(self) -> Column:
        """Whether any of the blend's signals has a score for the row."""
        return reduce(
            operator.or_, (F.col(name).isNotNull() for name in self._multipliers)
        )

    def best(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` rows from :func:`aggregate_signals`, with ``pos`` and the blended ``weight``."""
        ranked = top_tracks(
            candidates.withColumn("points", self.points), k, by="points"
        )
        return ranked.withColumn("weight", self.weight).drop("points")


def _explode_votes(votes: DataFrame) -> DataFrame:
    return (
        explode_tracks(votes)
        if "track_uris" in votes.columns
        else votes.filter("track_uri IS NOT NULL")
    )


def _match_track_partitioning(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return (
        partition_by_track(df, n_scores)
        if (n_scores := get_partition_size_hint(reference_df))
        else df
    )
