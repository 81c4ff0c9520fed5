"""Test the array kernels against plain Python references on generated input."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segue.llm.arrays import mix64, counts_to_offsets
from segue.llm.line_crf import LineModel, forward_backward, fit_line_model
from segue.llm.shingles import (
    compute_band_keys,
    fast_sketches,
    find_connected_components,
    shingle_sets,
)
from segue.llm.spans import WHITESPACE, split_lines, split_words
from segue.llm.text_statistics import PassageStats
from segue.llm.trigram_queries import build_trigram_query
from segue.llm.varints import pack, pack_sorted, unpack, unpack_sorted
from tests.llm import plain

hypothesis_settings = settings(deadline=None, database=None)
text_batches = st.lists(
    st.text("aaab \n\t\r\x00\x1c#Aé\xa0😀", max_size=60), max_size=6
)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


def arrow(texts):
    """Return the texts as a slice of a longer Arrow array, which is how the kernels receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@hypothesis_settings
@given(text_batches)
def test_splits_and_hashes_words_and_lines(texts):
    words = split_words(arrow(texts))
    lines = [
        [line.strip(WHITESPACE) for line in text.split("\n") if plain.words_of(line)]
        for text in texts
    ]
    for spans, expected in (
        (words, list(map(plain.words_of, texts))),
        (split_lines(words)[0], lines),
    ):
        pieces = [piece.decode() for piece in spans.pieces(slice(None))]
        assert split_by_offsets(pieces, spans.offsets) == expected
        assert (
            len(set(zip(pieces, spans.hashes())))
            == len(set(pieces))
            == len(set(spans.hashes()))
        )


@hypothesis_settings
@given(text_batches | st.lists(st.lists(st.sampled_from("ab")).map(" ".join)))
def test_passage_stats_match_reference(texts):
    words = split_words(arrow(texts))
    stats = PassageStats(words, words.hashes(), words.offsets)
    expected = [
        (*metrics[:3], metrics[4]) for metrics in map(plain.base_measures, texts)
    ]
    assert (
        list(
            zip(stats.n_words, stats.word_chars, stats.n_symbols, stats.n_repeat_words)
        )
        == expected
    )
    assert np.isfinite(stats.features()).all()


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from("aAbcd"), max_size=12).map(" ".join), max_size=12
    ),
    st.integers(1, 4),
)
def test_shingle_sets_and_connected_components_match_reference(texts, width):
    shingles, offsets = shingle_sets(arrow(texts), width)
    expected = plain.duplicate_groups(dict(enumerate(texts)), width, 50)
    assert list(
        zip(np.diff(offsets), find_connected_components(shingles, offsets, 50))
    ) == [row[:2] for row in expected.values()]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    """Compare the sketches of 400 pairs of sets with a Jaccard similarity of exactly 0.8."""
    sets = mix64(np.arange(1, 400 * size + 1, dtype=np.uint64)).reshape(400, size)
    left, right = (
        fast_sketches(s.ravel(), np.arange(401) * s.shape[1], 288)
        for s in (sets, sets[:, size // 5 :])
    )
    similarity = (left == right).mean(axis=1)
    assert left.max() < 2**63
    assert similarity.mean() == pytest.approx(0.8, abs=0.005)
    assert similarity.std() < 1.1 * np.sqrt(0.8 * 0.2 / 288)
    assert (
        (compute_band_keys(left, 48) == compute_band_keys(right, 48)).any(axis=1).all()
    )
    assert (fast_sketches(sets[7], np.array([0, size]), 288) == left[7]).all()


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varints_round_trip(lists):
    values = np.array(sum(lists, []), np.uint64)
    offsets = counts_to_offsets(np.array(list(map(len, lists)), int))
    assert (
        split_by_offsets(*unpack(pack(values, offsets)))
        == split_by_offsets(*unpack_sorted(pack_sorted(values, offsets)))
        == lists
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=seed + 1)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product((0, 1), repeat=len(emissions))))
    scores = labellings @ emissions + transitions[
        labellings[:, :-1], labellings[:, 1:]
    ].sum(axis=1)
    decoded = LineModel((1.0, 0.0), transitions.tolist()).decode(
        emissions[:, None], np.array([0, 0, len(emissions)])
    )
    assert decoded.tolist() == labellings[scores.argmax()].tolist()

    probs = np.exp(scores) / np.exp(scores).sum()
    marginals, transition_counts = forward_backward(
        emissions, transitions, [np.array([line]) for line in range(1, len(emissions))]
    )
    assert marginals == pytest.approx(probs @ labellings)
    assert transition_counts[0, 1] == pytest.approx(
        probs @ (labellings[:, :-1] < labellings[:, 1:]).sum(axis=1)
    )


def test_fitted_crf_uses_neighbouring_lines_to_correct_noise():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.random(300) < 0.5, 20)
    features = (labels + rng.normal(0, 0.7, 6000))[:, None]
    offsets = np.arange(0, 3001, 60)
    model = fit_line_model(features[:3000], labels[:3000], offsets)
    assert ((features[3000:, 0] > 0.5) == labels[3000:]).mean() < 0.8
    assert (model.decode(features[3000:], offsets) == labels[3000:]).mean() > 0.93


def matches_query(text, query):
    if isinstance(query, tuple):
        return (all if query[0] == "and" else any)(
            matches_query(text, subquery) for subquery in query[1]
        )
    return query is None or query in text.encode().lower()


regex_patterns = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "Bab", "é", "[ab]", "[^a]", ".", r"\b", "(?=b)", "(?i:AB)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "{}({})+", "({}){{2}}{}"]),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(hypothesis_settings, max_examples=300)
@given(regex_patterns)
def test_trigram_query_has_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    compiled = re.compile(pattern, re.ASCII)
    matches = {
        m[0]
        for text in product("abBé", repeat=5)
        if (m := compiled.search("".join(text)))
    }
    assert all(matches_query(match, query) for match in matches)
