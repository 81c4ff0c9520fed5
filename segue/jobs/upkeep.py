"""Jobs that apply ``playlist_revisions`` to stored tables. Reruns resume from the state in the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from segue.concurrency import run_concurrently
from segue.functions import lists
from segue.jobs.common import resolve_output_dir
from segue.operators.entries import drop_track_attributes
from segue.plans.recommender import Recommender
from segue.plans.upkeep import StoredCorpus, StoredFactors, StoredLists
from segue.sources.tables import read_table
from segue.workspace import materialize


def merge_playlist_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge playlist inserts, updates and deletes into the stored corpus.

    Returns ``(pid, revision_id, name, modified_at, n_entries, track_list)`` for non-deleted playlists.
    """
    corpus = _load_stored_corpus(spark, data_dir, resolve_output_dir(spark, output_dir))
    corpus.merge(read_table(spark, data_dir, "playlist_revisions"))
    return corpus.playlists().select(
        "pid", "revision_id", "name", "modified_at", *lists.summary()
    )


def refresh_rarity_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored rarity factors using only the changed playlists.

    Returns ``(track_uri, old_playlists, new_playlists, factor)`` for tracks whose playlist count changed; tracks no
    longer in the corpus have no factor.
    """
    output_root = resolve_output_dir(spark, output_dir)
    corpus = _load_stored_corpus(spark, data_dir, output_root)
    factors = StoredFactors(spark, f"{output_root}/factors", corpus)
    factors.start()
    corpus.merge(read_table(spark, data_dir, "playlist_revisions"))
    return factors.refresh()


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored recommendations from the revised corpus and return the diff against the previous ones.

    Returns ``(pid, track_uri, old_pos, new_pos, change)``, where ``change`` is added, removed or moved. Reruns
    return the same rows until the corpus changes again.
    """
    output_root = resolve_output_dir(spark, output_dir)
    queries = read_table(spark, data_dir, "query_playlists")
    corpus = _load_stored_corpus(spark, data_dir, output_root)
    recommendation_store = StoredLists(spark, f"{output_root}/recommendations")

    def store_initial_recommendations() -> None:
        recommendation_store.start(
            lambda: Recommender(corpus.playlists(version=0)).recommend(queries)
        )

    def merge_and_recommend() -> DataFrame:
        corpus.merge(read_table(spark, data_dir, "playlist_revisions"))
        return Recommender(
            materialize(drop_track_attributes(corpus.playlists(), "name"))
        ).recommend(queries)

    _, new_recommendations = run_concurrently(
        spark, store_initial_recommendations, merge_and_recommend
    )
    return recommendation_store.renew(new_recommendations, corpus.table.latest.version)


def _load_stored_corpus(
    spark: SparkSession, data_dir: str, output_root: str
) -> StoredCorpus:
    corpus = StoredCorpus(spark, f"{output_root}/corpus")
    corpus.start_from(read_table(spark, data_dir, "playlists"))
    return corpus
