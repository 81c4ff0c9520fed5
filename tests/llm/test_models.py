"""Test the language model against reference n-gram counts, and the trained filters on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from segue.llm import jobs, language_model
from segue.llm.language_model import NgramModel, count_ngrams, score_documents
from segue.llm.line_crf import LineModel
from segue.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    fit_quality_model,
)
from segue.llm.quality_rules import apply_quality_rules, fit_boilerplate_model
from segue.sources.tables import read_table
from tests.llm import plain
from tests.llm.plain import (
    index_by_id,
    documents,
    load_sample_texts,
    with_edge_case_texts,
)
from tests.support import (
    assert_tables_equal,
    final_plan,
    make_df,
    read_records,
    sample_dir,
)

SCORE_COLUMNS = ("n_words", "n_backoffs", "n_unknown", "log10_score")


def assert_scores(scores_df, expected):
    actual = index_by_id(scores_df, *SCORE_COLUMNS)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[doc_id] for doc_id in expected], list(expected.values()), rtol=1e-10
    )


@pytest.fixture(scope="module")
def ratings():
    return {
        record["doc_id"]: record["quality"]
        for record in read_records(sample_dir("sf0.01"), "labels")
    }


def test_language_model_scores_match_reference_sql_and_reuse_exchange(spark):
    scores_df = jobs.language_model_scores(spark, sample_dir("sf0.001"))
    assert_tables_equal(
        scores_df,
        plain.run_reference_sql("language_model_scores", sample_dir("sf0.001")),
    )
    assert "ReusedExchange" in final_plan(scores_df)


@pytest.fixture
def at_most_five_blocks(monkeypatch):
    """Fail any task that receives more than five blocks: four from upstream tasks and one from a saved model."""
    original_sum_shard = language_model._sum_shard

    def sum_shard_with_limit(blocks):
        if blocks.num_rows > 5:
            raise MemoryError(f"{blocks.num_rows} blocks in one task")
        return original_sum_shard(blocks)

    monkeypatch.setattr(language_model, "_sum_shard", sum_shard_with_limit)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_batching_and_sharding(spark, order):
    texts = with_edge_case_texts(
        load_sample_texts() | {-i: "the of the of the" for i in range(1, 100)}
    )
    scores_df = score_documents(
        documents(spark, texts), order=order, batch_bytes=20_000
    )
    assert_scores(scores_df, plain.compute_backoff_scores(texts, order))


def test_tree_aggregation_limits_fan_in_for_hot_keys(spark, at_most_five_blocks):
    texts = with_edge_case_texts(
        {doc_id: f"hot words {text}" for doc_id, text in load_sample_texts().items()}
    )
    docs = documents(spark, texts)
    options = {"batch_bytes": 8_000, "max_fan": 4}
    assert count_ngrams(docs, **options).layout.hops >= 3
    assert_scores(
        score_documents(docs, **options), plain.compute_backoff_scores(texts, 3)
    )


@pytest.mark.parametrize(
    ("model_bytes", "scoring_bytes"),
    [(10_000, 10**7), (10**7, 20_000), (10_000, 5_000)],
)
def test_saved_model_scores_new_texts(
    spark, tmp_path, at_most_five_blocks, model_bytes, scoring_bytes
):
    training = {
        doc_id: text for doc_id, text in load_sample_texts().items() if doc_id < 100
    }
    texts = with_edge_case_texts(
        {doc_id: text for doc_id, text in load_sample_texts().items() if doc_id >= 90}
    )
    count_ngrams(documents(spark, training), batch_bytes=model_bytes, max_fan=4).save(
        str(tmp_path)
    )
    scores_df = score_documents(
        documents(spark, texts),
        NgramModel.load(spark, str(tmp_path)),
        batch_bytes=scoring_bytes,
    )
    assert_scores(scores_df, plain.compute_backoff_scores(texts, 3, training))


@pytest.mark.parametrize(
    "model",
    [QualityModel((0.1, -1 / 3), 0.8), LineModel((1e-9,), ((0.5, -1.0), (0.0, 2.0)))],
)
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, model):
    model.save(spark, f"{tmp_path}/model")
    assert type(model).load(spark, f"{tmp_path}/model") == model
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, f"{tmp_path}/model")


def test_classifier_is_accurate_on_held_out_labels(spark, ratings):
    actual = index_by_id(
        jobs.score_document_quality(spark, sample_dir("sf0.01")),
        "held_out",
        "score",
        "predicted",
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [
                    actual[i][2] == quality
                    for i in ratings
                    if ratings[i] == quality and actual[i][0]
                ]
            )
            >= min_recall
        )


def test_classifier_training_ignores_held_out_and_negative_labels(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    quality_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, nullif(quality, 0)) AS quality"
    )
    altered_labels = labels.selectExpr("doc_id", quality_expr)
    assert jobs.train_quality_model(
        docs.repartition(3), altered_labels
    ) == jobs.train_quality_model(docs, labels)


@pytest.mark.parametrize("prior", [0.3, 0.7])
def test_classifier_estimates_prior_and_rejects_synthetic_negatives(
    spark, ratings, prior
):
    rng = random.Random(1)
    texts = load_sample_texts("sf0.01")
    positives = [texts[doc_id] for doc_id in ratings if ratings[doc_id]]
    # Use synthetic tables of numbers as low-quality documents.
    negatives = [
        " ".join(map(str, rng.sample(range(10**5), 80)))
        for _ in range(round(len(positives) * (1 / prior - 1)))
    ]
    docs = documents(spark, enumerate(positives + negatives))
    model = fit_quality_model(
        docs,
        make_df(spark, "doc_id bigint", zip(range(0, len(positives), 2))),
        sample_rows=400,
    )
    predictions = index_by_id(classify_quality(docs, model), "predicted")
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert (
        np.mean(
            [
                predicted == (doc_id < len(positives))
                for doc_id, predicted in predictions.items()
            ]
        )
        > 0.98
    )


def test_quality_rules_match_reference_metrics_and_keep_held_out_positives(
    strained, ratings
):
    whitespace_texts = {
        -1: "a b\na b \n a b\na b\n\n\n \n \na b\r",
        -2: "1 2 3 4 5 6\n1 2 3 4 5 x <é> #",
    }
    texts = with_edge_case_texts(load_sample_texts("sf0.01") | whitespace_texts)
    docs = documents(strained, texts)
    labels = read_table(strained, sample_dir("sf0.01"), "labels")
    quality_df = apply_quality_rules(
        docs,
        fit_boilerplate_model(docs, labels.filter("doc_id % 2 = 0"), sample_lines=1200),
    )
    actual = index_by_id(
        quality_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        i: plain.base_measures(t) for i, t in texts.items()
    }
    assert not any(failed and kept for *_, failed, kept in actual.values())
    for quality, min_recall in ((1, 0.98), (0, 0.8)):
        held_out_predictions = [
            actual[i][-1]
            for i in ratings
            if i % 2 and ratings[i] == quality and not actual[i][-2]
        ]
        assert np.mean(np.equal(held_out_predictions, quality)) >= min_recall
