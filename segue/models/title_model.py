"""A model that recommends tracks from a playlist title.

Each title *feature* has its own distribution over tracks, and a track is scored by summing over the title's
features. Features are the title's terms and word prefixes; prefixes generalize to misspelled, concatenated
and stylized words that do not appear in the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions import lists
from segue.operators import titles
from segue.operators.corpus import Corpus
from segue.operators.joins import skew_join
from segue.operators.partitioning import repartition_by_keys
from segue.operators.popularity import occurrence_counts
from segue.operators.ranking import top_tracks
from segue.operators.scores import aggregate_unseen_signals
from segue.settings import LIST_LENGTH
from segue.sources.tables import store_table
from segue.workspace import materialize, materialize_with_metrics

_PREFIX_LENGTH = 4
# Candidate strengths of the Dirichlet prior, as pseudo-counts of playlist entries.
_SMOOTHINGS = (50, 200, 800, 3200, 12800, 51200)
_POPULARITY_SHARE = 0.05
# Probabilities are stored as integer multiples of 1 / _FIXED_POINT_SCALE so that sums do not depend on row order.
_FIXED_POINT_SCALE = 10**13


@dataclass(frozen=True)
class TitleModel:
    """Title-based recommender with ``(feature, track_uri, weight)`` weights and ``(track_uri, prior)`` priors."""

    weights: DataFrame
    priors: DataFrame

    @classmethod
    def fit(cls, playlists: DataFrame) -> "TitleModel":
        """Estimate each feature's track distribution and smoothing strength.

        Counts are smoothed towards global popularity, using the strength that maximizes the leave-one-out
        likelihood. Uninformative words get the strongest smoothing and contribute little to the score.
        """
        track_counts, metrics = materialize_with_metrics(
            occurrence_counts(playlists), entries=F.sum("n_occurrences")
        )
        priors = track_counts.select(
            "track_uri",
            (F.col("n_occurrences") / (metrics["entries"] or 1)).alias("prior"),
        )
        feature_tracks = Corpus(playlists).pass_to_tracks(_extract_features(playlists))
        pair_counts = materialize(
            feature_tracks.groupBy("feature", "track_uri").count()
        )

        leave_one_out_prior = f"(n_occurrences - 0.5d) / {metrics['entries'] or 1}"
        candidate_fits = ", ".join(
            f"struct(sum(count * ln(count - 1 + {strength} * {leave_one_out_prior}))"
            f" - sum(count) * ln(sum(count) - 1 + {strength}) AS likelihood, sum(count) + {strength} AS mass)"
            for strength in _SMOOTHINGS
        )
        normalizers = (
            skew_join(pair_counts, track_counts, "track_uri")
            .groupBy("feature")
            .agg(F.expr(f"greatest({candidate_fits}).mass AS mass"))
        )
        weight = f"bigint(count / mass * {_FIXED_POINT_SCALE}) AS weight"
        return cls(
            skew_join(pair_counts, normalizers, "feature").selectExpr(
                "feature", "track_uri", weight
            ),
            priors,
        )

    def save(self, path: str) -> None:
        store_table(self.weights, f"{path}/weights")
        store_table(self.priors, f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleModel":
        return cls(
            spark.read.parquet(f"{path}/weights"), spark.read.parquet(f"{path}/priors")
        )

    def recommend(self, queries: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return ``(pid, pos, track_uri, score)`` for each query with a title term, even an out-of-vocabulary one."""
        features = materialize(_extract_features(queries))
        titled_queries, metrics = materialize_with_metrics(
            queries.select("pid", "tracks").join(
                features.filter("feature LIKE 'term:%'"), "pid", "semi"
            ),
            held=F.max(F.size(lists.track_set())),
        )
        # Tracks with no matching feature are scored by their prior alone, so only the most popular can make the top k.
        popular_tracks = self.priors.orderBy(F.desc("prior"), "track_uri").limit(
            k + (metrics["held"] or 0)
        )
        ranked_uris = popular_tracks.selectExpr(
            "sort_array(collect_list(struct(-prior, track_uri))).track_uri"
        ).scalar()
        fallback_uris = F.slice(ranked_uris, 1, k + F.size(lists.track_set()))
        votes = {
            "weight": skew_join(
                self.weights, features.join(titled_queries, "pid", "semi"), "feature"
            ),
            "reserve": titled_queries.select(
                "pid", fallback_uris.alias("track_uris"), F.lit(0).alias("weight")
            ),
        }
        score = F.expr(
            f"coalesce(weight, 0) / {_FIXED_POINT_SCALE} + {_POPULARITY_SHARE}d * prior"
        )
        scores = skew_join(
            aggregate_unseen_signals(votes, titled_queries),
            self.priors,
            "track_uri",
            costly=True,
        )
        return top_tracks(scores.withColumn("score", score), k, "score").select(
            "pid", "pos", "track_uri", "score"
        )


def _extract_features(playlists: DataFrame) -> DataFrame:
    """Extract title terms and word prefixes as distinct ``(pid, feature)`` rows."""
    terms = titles.title_terms(playlists, titles.build_vocabulary(playlists))
    prefix_array = F.regexp_extract_all(
        F.lower("name"), F.lit(rf"(\p{{L}}{{3,{_PREFIX_LENGTH}}})\p{{L}}*"), 1
    )
    prefixes = playlists.select(
        "pid", F.explode(prefix_array).alias("prefix")
    ).selectExpr("pid", "'prefix:' || prefix")
    return repartition_by_keys(
        terms.selectExpr("pid", "'term:' || term AS feature").union(prefixes), "pid"
    ).distinct()
