"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from segue import Recommender
from segue.jobs import recommendations, signals, titles
from segue.jobs.common import read_corpus_and_queries
from tests.support import final_plan, playlist, sample_dir, write_data_dir


def extract_executed_plan(plan: str) -> str:
    """Return the executed plan tree, without the initial AQE plan and the node details that follow it."""
    return plan.partition("== Initial Plan ==")[0]


def shuffle_keys(plan: str) -> set[str]:
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    }


@pytest.fixture(scope="module")
def main_plan(spark):
    return final_plan(recommendations.recommend_tracks(spark, sample_dir("sf0.001")))


def test_main_job_has_no_python_udfs_or_cross_joins(main_plan):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", main_plan
    )


def test_main_job_prunes_album_and_artist_columns(main_plan):
    schemas = re.findall("ReadSchema: (.*)", main_plan)
    assert schemas and not any(
        "album_uri" in schema or "artist_uri" in schema for schema in schemas
    )


def test_track_list_exchange_is_reused(main_plan):
    assert extract_executed_plan(main_plan).count("ReusedExchange") == 1


def test_no_shuffle_is_keyed_by_track_or_term_alone(main_plan):
    assert shuffle_keys(main_plan) - {"word"} == {
        "pid",
        "term, track_uri",
        "pid, track_uri",
    }


def test_main_job_scans_corpus_three_times(spark):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    playlists, queries = read_corpus_and_queries(spark, sample_dir("sf0.001"))
    Recommender(playlists.mapInArrow(count_rows, playlists.schema)).recommend(
        queries
    ).collect()
    assert scanned_rows.value == 3 * playlists.count()


def test_rare_seed_shuffles_only_its_neighbors(spark, tmp_path):
    corpus = [
        playlist(pid, [f"t{pid + i}" for i in range(5)], "chill") for pid in range(3000)
    ]
    data_dir = write_data_dir(
        tmp_path, playlists=corpus, query_playlists=[playlist(1, "t100")]
    )
    playlists, queries = read_corpus_and_queries(spark, data_dir)
    votes = Recommender(playlists).votes("neighborhood", queries)
    assert len(votes.collect()) == 5
    assert re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", extract_executed_plan(final_plan(votes))
    ) == ["5", "5"]


def test_title_scores_and_similarities_do_not_shuffle_track_lists(spark):
    for job in (titles.title_scores_cleaned, signals.neighbor_similarity):
        assert "pid" not in shuffle_keys(final_plan(job(spark, sample_dir("sf0.001"))))


def test_candidates_are_limited_before_shuffle_by_query(main_plan):
    assert "row_number(), 500, Partial" in main_plan


def test_popular_tracks_avoids_global_sort(spark):
    plan = final_plan(signals.popular_tracks(spark, sample_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
