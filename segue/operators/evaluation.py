"""Evaluation of ranked recommendations against the tracks held out from each query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.joins import sized_join, skew_join
from segue.operators.scores import exclude_seeds
from segue.settings import LIST_LENGTH
from segue.workspace import materialize


class GroundTruth:
    """The relevant tracks for each query: its distinct holdout tracks, excluding its seeds.

    Attributes:
        tracks: the relevant ``(pid, track_uri)`` pairs.
        sizes: ``(pid, n_truth)`` for queries with at least one relevant track.
    """

    def __init__(
        self, holdout: DataFrame, queries: DataFrame, list_length: int = LIST_LENGTH
    ):
        holdout_tracks = (
            holdout.filter("track_uri IS NOT NULL")
            .select("pid", "track_uri")
            .distinct()
        )
        query_holdout = skew_join(holdout_tracks, queries.select("pid"), "pid", "semi")
        self.tracks = materialize(exclude_seeds(query_holdout, queries))
        self.sizes = materialize(
            self.tracks.groupBy("pid").agg(F.count("*").alias("n_truth"))
        )
        self._list_length = list_length

    def judge(self, ranked: DataFrame) -> DataFrame:
        """Return ``(pid, n_truth, n_hits, r_precision, ndcg, first_hit)`` for every query with ground truth."""
        metrics = self.judge_hits(ranked).drop("n_truth")
        return self.sizes.join(metrics, "pid", "left").fillna(
            0, ["n_hits", "r_precision", "ndcg"]
        )

    def judge_hits(
        self, ranked: DataFrame, group_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute metrics for rankings with at least one hit; ``group_keys`` distinguish rankings of the same query.

        ``r_precision`` is the fraction of relevant tracks found in the top ``n_truth`` positions.
        ``ndcg`` discounts each hit by ``log2(pos + 1)`` and normalizes the sum by the ideal DCG.
        """
        positions = f"sequence(1, least(n_truth, {self._list_length}))"
        ideal_dcg = (
            f"aggregate({positions}, 0d, (gain, place) -> gain + 1 / log2(place + 1))"
        )
        hits = sized_join(ranked, self.tracks, ["pid", "track_uri"], "semi")
        return (
            sized_join(hits, self.sizes, "pid")
            .groupBy("pid", "n_truth", *group_keys)
            .agg(
                F.expr("count(*) AS n_hits"),
                F.expr("count_if(pos <= n_truth) / n_truth AS r_precision"),
                F.expr(f"least(1d, sum(1 / log2(pos + 1)) / {ideal_dcg}) AS ndcg"),
                F.expr("min(pos) AS first_hit"),
            )
        )

    def artist_precision(self, ranked: DataFrame, artists: DataFrame) -> DataFrame:
        """Return ``(pid, artist_precision)``: like ``r_precision``, but any track by a relevant artist counts.

        ``artists`` has columns ``(track_uri, artist_uri)``. The metric is null if no relevant track has a known artist.
        """
        top_r = sized_join(ranked, self.sizes, "pid").filter("pos <= n_truth")
        combined = top_r.selectExpr("pid", "track_uri", "true AS is_listed").union(
            self.tracks.selectExpr("*", "false")
        )
        return (
            skew_join(combined, artists, "track_uri")
            .groupBy("pid", "artist_uri")
            .agg(
                F.expr("bool_or(is_listed) AS is_listed"),
                F.expr("bool_or(NOT is_listed) AS is_wanted"),
            )
            .groupBy("pid")
            .agg(
                F.expr(
                    "avg(int(is_listed)) FILTER (WHERE is_wanted) AS artist_precision"
                )
            )
        )

    def label(self, candidates: DataFrame) -> DataFrame:
        """Add ``label``: 1 for a relevant track, 0 for any other, and null if the query has no ground truth."""
        labeled = candidates.join(
            self.tracks.withColumn("label", F.lit(1.0)), ["pid", "track_uri"], "left"
        )
        label = F.expr("if(n_truth IS NULL, NULL, coalesce(label, 0d))")
        return labeled.join(self.sizes, "pid", "left").select(
            *candidates.columns, label.alias("label")
        )
