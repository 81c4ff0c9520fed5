"""A linear-chain conditional random field (Lafferty et al., 2001) that labels lines as content or boilerplate."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from segue.llm.arrays import positions_in_row
from segue.llm.fitting import minimize_adam, sigmoid, fit_standardizer, with_bias
from segue.llm.storable import Storable

_STEPS, _RATE = 200, 0.2


@dataclass(frozen=True)
class LineModel(Storable):
    """CRF parameters. A label sequence scores the dot product of ``weights`` (bias last) with each boilerplate line's
    features, plus ``transitions[a][b]`` for each transition from label ``a`` to ``b``; 0 is content and 1 is boilerplate.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]] = (
        (0.0, 0.0),
        (0.0, 0.0),
    )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a per-line boilerplate mask from each text's most likely label sequence; ties resolve to content."""
        emission_scores = (with_bias(features) @ self.weights).tolist()
        paths = (
            self._viterbi(emission_scores[start:end])
            for start, end in pairwise(offsets.tolist())
            if end > start
        )
        return np.fromiter(
            (label for path in paths for label in path), bool, len(emission_scores)
        )

    def _viterbi(self, emission_scores: list[float]) -> list[bool]:
        (stay_content, leave_content), (leave_boilerplate, stay_boilerplate) = (
            self.transitions
        )
        content_score = 0.0
        boilerplate_score = emission_scores[0]
        backpointers = []
        for score in emission_scores[1:]:
            to_content = (
                content_score + stay_content,
                boilerplate_score + leave_boilerplate,
            )
            to_boilerplate = (
                content_score + leave_content,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
            )
            content_score = max(to_content)
            boilerplate_score = max(to_boilerplate) + score
        path = [boilerplate_score > content_score]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        return path[::-1]


def fit_line_model(
    features: np.ndarray, is_boilerplate: np.ndarray, offsets: np.ndarray
) -> LineModel:
    """Maximize the conditional likelihood of labelled lines under a unit Gaussian prior."""
    if not len(features):
        return LineModel((0.0,) * (features.shape[1] + 1))
    standardizer = fit_standardizer(features)
    scaled_features = with_bias(features) @ standardizer
    labels = is_boilerplate.astype(int)
    line_numbers = positions_in_row(offsets)
    non_first_lines = np.flatnonzero(line_numbers)
    observed_counts = np.bincount(
        2 * labels[non_first_lines - 1] + labels[non_first_lines], minlength=4
    )
    lines_by_position = np.split(
        np.argsort(line_numbers, kind="stable"), np.cumsum(np.bincount(line_numbers))
    )[1:-1]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_counts = forward_backward(
            scaled_features @ params[:-4], params[-4:].reshape(2, 2), lines_by_position
        )
        return (
            np.append(
                (marginals - labels) @ scaled_features,
                expected_counts.ravel() - observed_counts,
            )
            + params
        ) / len(scaled_features)

    fitted = minimize_adam(
        compute_gradient, np.zeros(scaled_features.shape[1] + 4), _STEPS, _RATE
    )
    return LineModel(
        tuple((standardizer @ fitted[:-4]).tolist()),
        tuple(map(tuple, fitted[-4:].reshape(2, 2).tolist())),
    )


def forward_backward(
    emission_scores: np.ndarray,
    transitions: np.ndarray,
    lines_by_position: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal boilerplate probability and the expected transition counts, vectorized over all texts.

    ``lines_by_position`` holds the indices of all second lines, then of all third lines, and so on.
    """
    transition_potentials = np.exp(transitions)
    emissions = sigmoid(np.clip(emission_scores, -30, 30)[:, None] * [-1, 1])
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    normalizers = np.ones((len(emission_scores), 1))
    for lines in lines_by_position:
        unnormalized = forward[lines - 1] @ transition_potentials * emissions[lines]
        normalizers[lines] = unnormalized.sum(axis=1, keepdims=True)
        forward[lines] = unnormalized / normalizers[lines]
    for lines in reversed(lines_by_position):
        weighted_backward = backward[lines] * emissions[lines] / normalizers[lines]
        backward[lines - 1] = weighted_backward @ transition_potentials.T
        expected_counts += (
            forward[lines - 1].T @ weighted_backward * transition_potentials
        )
    return forward[:, 1] * backward[:, 1], expected_counts
