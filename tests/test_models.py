"""Tests for the trained models: accuracy on held-out tracks and output shape on edge-case rows."""

import numpy as np
import pytest
from segue.models import supervised
from segue.models.title_model import TitleModel
from tests import accuracy
from tests.support import run_reference_query, make_df, playlist, rows, sample_dir

EXAMPLES_SCHEMA = "pid bigint, pos int, track_uri string, title double, label double"


def seeded_queries(data_dir):
    return set(
        run_reference_query("neighbor_similarity", data_dir)["query_pid"].to_pylist()
    )


def titled_queries(data_dir):
    return {
        row["pid"]
        for row in run_reference_query("title_terms", data_dir).to_pylist()
        if row["role"] == "query"
    }


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


def test_title_scores_depend_only_on_lowercased_title(spark):
    corpus = [playlist(pid, "a b", "Christmas") for pid in range(3)]
    corpus += [playlist(pid, "c d", "gym") for pid in range(3, 7)]
    queries = [
        playlist(1, None, "christmsa"),
        playlist(2, "unknown", "CHRISTMSA"),
        playlist(3, None, "up"),
    ]
    actual = rows(
        TitleModel.fit(make_df(spark, "playlists", corpus)).recommend(
            make_df(spark, "query_playlists", queries)
        )
    )
    assert [row[2] for row in actual] == list("abcdabcd")
    assert [row[1:] for row in actual[:4]] == [row[1:] for row in actual[4:]]


@pytest.mark.parametrize("label", [None, 0.0, 1.0])
def test_single_class_labels_yield_no_coefficients_and_preserve_ranking(spark, label):
    examples = make_df(
        spark,
        EXAMPLES_SCHEMA,
        [(pid, pos, "zyx"[pos - 1], 0.5, label) for pid in (1, 2) for pos in (1, 2, 3)],
    )
    assert rows(supervised.fit_signal_coefficients(examples, ["title"])) == []
    reranked_df = supervised.rerank(examples, ["title"])
    assert rows(reranked_df, "pid", "pos", "track_uri") == rows(
        examples, "pid", "pos", "track_uri"
    )


def test_rerank_has_no_label_leakage(spark):
    def predict_by_fold(odd_fold_positive_pos):
        examples = [
            (
                pid,
                pos,
                f"t{pos}",
                1 / pos,
                float(pos == (odd_fold_positive_pos if pid % 2 else 1)),
            )
            for pid in range(-4, 4)
            for pos in range(1, 6)
        ]
        predictions = rows(
            supervised.rerank(make_df(spark, EXAMPLES_SCHEMA, examples), ["title"]),
            "pid",
            "track_uri",
            "probability",
        )
        return [
            [row[2] for row in predictions if row[0] % 2 == fold] for fold in (0, 1)
        ]

    (even_before, odd_before), (even_after, odd_after) = predict_by_fold(
        1
    ), predict_by_fold(5)
    assert odd_after == pytest.approx(odd_before, rel=1e-6)
    assert even_after != pytest.approx(even_before, rel=0.1)
