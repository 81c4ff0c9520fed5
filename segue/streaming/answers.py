"""Streaming recommendations for incoming query playlists."""

from pyspark.sql import DataFrame, SparkSession

from segue.operators.ranking import collect_track_lists
from segue.plans.index import CorpusIndex
from segue.plans.recommender import Recommender
from segue.streaming.base import TableStream
from segue.workspace import materialize_and_select, materialize, get_measured_size


class QueryRecommendationStream(TableStream):
    """Appends one ``(pid, n_tracks, track_list)`` row per query playlist, skipping pids already processed.

    The recommender's corpus is indexed in the stream's folder on the first run. Each batch looks up only what it needs.
    """

    def __init__(self, spark: SparkSession, folder: str, recommender: Recommender):
        super().__init__(spark, folder)
        self._index = CorpusIndex(spark, f"{folder}/index", recommender)
        self._answers = self.open_table("answers", ["pid"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        self._answers.create_if_missing("pid bigint, n_tracks int, track_list string")
        return source_df

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        processed = self._answers.lookup(materialize_and_select(batch_df, "pid"))
        new_queries = materialize(
            batch_df.join(processed, "pid", "anti").dropDuplicates(["pid"])
        )
        if get_measured_size(new_queries).rows == 0:
            return
        track_lists = collect_track_lists(self._index.recommend(new_queries))
        recommendations = (
            new_queries.select("pid")
            .join(track_lists, "pid", "left")
            .fillna({"n_tracks": 0, "track_list": ""})
        )
        self._answers.upsert(recommendations, tag)

    def result(self) -> DataFrame:
        return self._answers.read()
