"""Test each pipeline stage against a brute-force reference run on that stage's actual input."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.support import read_records, sample_dir


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by ``doc_id``."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, sample_dir("sf0.01"), str(output_dir))
    tables = {
        name: pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: {row["doc_id"]: row for row in table} for name, table in tables.items()
    }


def texts_by_id(stage_rows):
    return {doc_id: row["text"] for doc_id, row in stage_rows.items()}


def test_quality_classifier_drops_low_quality_documents_and_leaves_others_unchanged(
    stored,
):
    retained = stored["quality_classifier"]
    labels = read_records(sample_dir("sf0.01"), "labels")
    assert all(
        retained.get(row["doc_id"], row) == row
        for row in read_records(sample_dir("sf0.01"), "documents")
    )
    assert sum(
        (label["doc_id"] in retained) == label["quality"] for label in labels
    ) >= 0.98 * len(labels)


def test_line_dedup_removes_repeated_lines(stored):
    before = texts_by_id(stored["quality_classifier"])
    after = stored["line_dedup"]
    for doc_id, removed in plain.removed_lines(before).items():
        lines = [line for line in before[doc_id].split("\n") if plain.words_of(line)]
        expected_words = plain.words_of(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
        assert expected_words == (
            plain.words_of(after[doc_id]["text"]) if doc_id in after else []
        )
    assert len(after) < len(before) and all(
        row["n_chars"] == len(row["text"]) for row in after.values()
    )


def test_near_dedup_keeps_one_document_per_group(stored):
    before = stored["line_dedup"]
    groups = plain.duplicate_groups(texts_by_id(before), 5)
    assert (
        stored["near_dedup"]
        == {doc_id: before[doc_id] for doc_id, (*_, kept) in groups.items() if kept}
        != before
    )


def test_decontamination_drops_contaminated_documents(stored):
    before = stored["near_dedup"]
    leaks = plain.find_contaminated_words(
        texts_by_id(before), plain.load_sample_texts("sf0.01", "benchmark")
    )
    assert (
        stored["decontamination"]
        == {doc_id: before[doc_id] for doc_id in before if not leaks[doc_id]}
        != before
    )


def test_byte_bpe_encodes_all_remaining_documents(stored):
    expected = {
        i: (plain.rank_encoder().encode_ordinary(t), True)
        for i, t in texts_by_id(stored["decontamination"]).items()
    }
    assert {
        doc_id: (row["ids"], row["round_trips"])
        for doc_id, row in stored["byte_bpe"].items()
    } == expected


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_pipeline(**conditions):
        def make_stage(name):
            return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
                conditions[name]
            )

        started_stages = []
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
        )
        return (
            started_stages,
            corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path)).count(),
        )

    def count_multiples(divisor):
        return sum(
            row["doc_id"] % divisor == 0
            for row in read_records(sample_dir("sf0.001"), "documents")
        )

    with pytest.raises(Exception, match="stopped halfway"):
        run_pipeline(
            halves="doc_id % 2 = 0",
            thirds="if(doc_id % 3 = 0, raise_error('stopped halfway'), true)",
        )
    stage_filters = {"halves": "doc_id % 2 = 0", "thirds": "doc_id % 3 = 0"}
    assert run_pipeline(**stage_filters) == (["thirds"], count_multiples(6))
    assert run_pipeline(**stage_filters) == ([], count_multiples(6))
    assert run_pipeline(fifths="doc_id % 5 = 0", **stage_filters) == (
        ["fifths", "halves", "thirds"],
        count_multiples(30),
    )
