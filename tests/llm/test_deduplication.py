"""Test near-duplicate detection, line deduplication and decontamination against brute-force references.

The generated words are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from segue.llm import decontamination, jobs, near_duplicates
from segue.llm.decontamination import OverlapConfig, find_leaks
from segue.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from segue.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from segue.llm.shingles import shingle_sets
from tests.llm import plain
from tests.llm.plain import index_by_id, documents, random_words, with_edge_case_texts
from tests.support import assert_tables_equal, make_df, rows, sample_dir


def mutate_words(words: list[str], count: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), count),
            random_words(seed, count),
        )
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def test_near_duplicates_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_tables_equal(
        jobs.near_duplicates(spark, data_dir),
        plain.run_reference_sql("near_duplicates", data_dir),
    )


def test_clusters_larger_than_block_size_match_reference(strained):
    base = random_words(1, 150)
    chain = random_words(2, 260)
    template = random_words(3, 100)
    variants = [mutate_words(base, seed % 7, seed) for seed in range(100, 220)]
    subvariants = [
        mutate_words(variant, 1, seed)
        for seed, variant in enumerate(variants[::3], start=300)
    ]
    windows = [chain[start : start + 100] for start in range(0, 160, 8)]
    templated = [template + random_words(seed, 30) for seed in range(400, 430)]
    at_threshold = [random_words(5, 104)[:length] for length in (104, 84, 67)]
    corpus = [
        " ".join(words)
        for words in variants
        + subvariants
        + windows
        + templated
        + at_threshold
        + [base] * 100
    ]
    texts = with_edge_case_texts(
        dict(zip(random.Random(0).sample(range(-500, 500), len(corpus)), corpus))
    )

    groups_df = find_duplicate_groups(
        documents(strained, texts), SimilarityConfig(block_shingles=1200)
    )
    assert index_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == plain.duplicate_groups(texts, 5)


def test_large_templated_cluster_avoids_pairwise_block_comparison(spark, monkeypatch):
    template = random_words(1, 100)
    texts = {
        seed: " ".join(template + random_words(seed, 5 + seed % 30))
        for seed in range(2, 302)
    }
    shingles, offsets = shingle_sets(pa.array(texts.values()), 5)
    doc_shingles = np.split(shingles.view(np.int64), offsets[1:-1])
    # The leader has ten unique words, so many members are not similar enough to it and match only shorter documents.
    records = [
        (5, doc_id, doc_id, len(hashes), hashes)
        for doc_id, hashes in zip(texts, doc_shingles)
    ]
    members = make_df(
        spark,
        "leader bigint, doc_id bigint, member bigint, n_shingles bigint, set array<bigint>",
        records,
    )
    monkeypatch.setattr(
        near_duplicates,
        "_forests",
        lambda *_: pytest.fail("blocks were compared pairwise"),
    )

    edges = near_duplicates._find_large_cluster_edges(
        members, SimilarityConfig(block_shingles=1200)
    )
    groups = plain.duplicate_groups(texts, 5)
    assert rows(edges) == [
        (doc_id, 5) for doc_id in texts if groups[doc_id][1] == groups[5][1]
    ]
    assert edges.count() == 150


def test_keeps_one_row_per_duplicate_group_at_low_threshold(spark):
    originals = [random_words(seed, 104) for seed in range(40)]
    # Each truncated copy shares exactly half of its original's shingles.
    truncated = [
        ("half", 100 + i, " ".join(words[:54])) for i, words in enumerate(originals)
    ]
    expected = [("whole", i, " ".join(words)) for i, words in enumerate(originals)] + [
        ("own", 50, "own text")
    ]
    duplicates = [
        expected[0],
        expected[0],
        ("copy under a kept id", 50, expected[1][2]),
    ]
    docs = make_df(
        spark,
        "kept string, doc_id bigint, text string",
        expected + truncated + duplicates,
    )
    assert rows(
        drop_near_duplicates(docs, SimilarityConfig(percent=50, band_rows=3))
    ) == sorted(expected)


def test_drop_repeated_lines_on_known_examples(spark):
    passage = " ".join(random_words(1, 50))
    texts = {
        1: f"a\nb\nc\nd\n{passage}\nend",
        2: "own\n\n a\r\n\nb\nc\n\nmore",
        3: "a\nb\nother\nc\nd",
        4: f"new\n{passage}\nend\nlast",
        5: "b\nc\nd\n",
        6: "x\nx\nx\nx\nx",
        7: " ",
    }
    deduped_df = drop_repeated_lines(
        documents(spark, texts).selectExpr("*", "-1L AS n_chars"),
        length_column="n_chars",
    )
    assert rows(deduped_df) == [
        (1, texts[1], -1),
        (2, "own\n\n\nmore", 10),
        (3, texts[3], -1),
        (4, "new\nlast", 8),
        (6, "x", 1),
        (7, " ", -1),
    ]


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 9), (1, 50)])
def test_removed_lines_match_reference(strained, min_lines, min_words):
    rng = random.Random(1)
    lines = [
        "hot",
        "hot",
        "hot ",
        "",
        *(" ".join(random_words(seed, seed)) for seed in (1, 2, 4, 8, 25, 49, 50)),
    ]
    random_texts = {
        -i: "\n".join(rng.choices(lines, k=rng.randrange(14))) for i in range(1, 200)
    }
    texts = with_edge_case_texts(plain.load_sample_texts() | random_texts)
    deduped_df = remove_repeated_lines(documents(strained, texts), min_lines, min_words)
    assert index_by_id(deduped_df, "removed_lines") == plain.removed_lines(
        texts, min_lines, min_words
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(stock_contexts=0)],
    ids=["by_comparison", "by_variants"],
)
def test_finds_leaks_despite_substitutions_case_and_punctuation(strained, overlap):
    item = random_words(1, 30)
    filler = " ".join(random_words(2, 20))
    short = random_words(3, 9)
    too_short = random_words(4, 4)
    items = plain.load_sample_texts(table="benchmark") | {
        -1: " ".join(item),
        -2: " ".join(item),
        -3: " ".join(short),
        -4: " ".join(too_short),
        -5: None,
    }
    passages = [
        mutate_words(item[seed % 9 :][: 12 + seed % 10], seed % 5, seed)
        for seed in range(100, 400)
    ]
    passages += [
        short,
        mutate_words(short, 1, 9),
        too_short,
        [f"“{word.upper()}”," for word in item],
    ]
    injected_texts = {
        -i: " ".join([filler] * (i % 2) + passage + [filler] * (i % 3))
        for i, passage in enumerate(reversed(passages), start=1)
    }
    texts = with_edge_case_texts(plain.load_sample_texts() | injected_texts)

    benchmark = make_df(strained, "item_id bigint, text string", items.items())
    leaks_df = find_leaks(documents(strained, texts), benchmark, overlap)
    actual = index_by_id(
        leaks_df, "leaked_spans", "contaminated", "n_leaked_words", "first_item"
    )
    expected = plain.find_contaminated_words(texts, items)
    assert {
        i: {word for span in row[0] for word in range(*span)}
        for i, row in actual.items()
    } == expected
    assert [actual[-i][1:] for i in range(1, 5)] == [
        (True, 30, -2),
        (False, 0, None),
        (False, 0, None),
        (True, 9, -3),
    ]
    assert 100 < sum(map(bool, expected.values())) < 300


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    phrase = random_words(1, 9)
    item_words = {
        seed: random_words(seed, 3) + phrase + random_words(seed + 1000, 8)
        for seed in range(100, 300)
    }
    items = {seed: " ".join(words) for seed, words in item_words.items()} | {
        7: " ".join([*phrase, "so", "short"])
    }
    texts = {
        seed: " ".join(random_words(seed, 9) + phrase + random_words(-seed, 9))
        for seed in range(2000, 2200)
    }
    texts |= {
        seed: " ".join(mutate_words(item_words[seed], seed % 4, seed + 5000))
        for seed in range(100, 130)
    }
    texts |= {1: f"it is {items[7]} here", 2: " ".join(item_words[200][:11])}
    pair_count = spark.sparkContext.accumulator(0)
    original_verify = decontamination._verify

    def count_and_verify(pairs, overlap):
        pair_count.add(len(pairs))
        return original_verify(pairs, overlap)

    monkeypatch.setattr(decontamination, "_verify", count_and_verify)
    leaks_df = find_leaks(
        documents(spark, texts),
        make_df(spark, "item_id bigint, text string", items.items()),
    )
    actual = index_by_id(leaks_df, "leaked_spans", "first_item")
    leaked = {
        i: {word for span in row[0] for word in range(*span)}
        for i, row in actual.items()
    }
    assert leaked == plain.find_contaminated_words(texts, items)
    assert [actual[doc_id][1] for doc_id in (1, 2, 100, 2000)] == [7, None, 100, None]
    assert 0 < pair_count.value < 10 * len(texts)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_rows_with_null_or_duplicate_ids_are_distinguished_by_text(
    spark, strained, may_broadcast
):
    session = spark if may_broadcast else strained
    item = " ".join(random_words(1, 13))
    docs = documents(
        session,
        [(None, "x\n" * 4 + item), (None, "a\nb\nc"), (1, "a\nb\nc\nd"), (1, item)],
    )
    leaks_df = find_leaks(
        remove_repeated_lines(docs),
        make_df(session, "item_id bigint, text string", [(None, item)]),
    )
    assert set(rows(leaks_df, "doc_id", "text", "contaminated")) == {
        (None, f"x\n{item}", True),
        (None, "a\nb\nc", False),
        (1, "d", False),
        (1, item, True),
    }


def test_rejects_configs_that_would_miss_matches():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(substitutions=3)
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
    with pytest.raises(ValueError, match="fewer band_rows"):
        SimilarityConfig(percent=30)
    assert (SimilarityConfig().bands, SimilarityConfig(percent=70).bands) == (48, 116)
