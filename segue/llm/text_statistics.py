"""Language-agnostic statistics for passages, which may be whole texts or single lines.

Passage boundaries are given as ``offsets`` into the words of a batch.
"""

import string

import numpy as np

from segue.llm.arrays import GOLDEN_GAMMA, row_indices, row_sums, run_offsets
from segue.llm.spans import WHITESPACE, Spans, hash_windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_CHAR_CLASSES = (
    WHITESPACE,
    SYMBOLS,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
(
    _SPACE,
    _SYMBOL,
    _LOWER,
    _UPPER,
    _DIGIT,
    _STOP,
    _EXCLAMATION,
    _OTHER,
    _WIDE,
    _CONTINUATION,
) = range(len(_CHAR_CLASSES) + 3)
_SHORT_WORD_BYTES = 3


class PassageStats:
    """Per-passage counts used by the quality rules and models."""

    N_FEATURES = 12

    def __init__(self, words: Spans, hashes: np.ndarray, offsets: np.ndarray):
        self._words = words
        self._hashes = hashes
        self._offsets = offsets
        self._bytes = _count_bytes(words, offsets)
        self.n_words = np.diff(offsets)
        self.word_chars = (
            self._bytes.sum(axis=1)
            - self._bytes[:, _SPACE]
            - self._bytes[:, _CONTINUATION]
        )
        self.n_symbols = self._bytes[:, _SYMBOL].copy()
        self.n_repeat_words = _count_repeated_words(hashes, offsets)

    def features(self) -> np.ndarray:
        """Return one feature row per passage: character class ratios, short and repeated word ratios, and log lengths."""
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        is_consecutive_repeat = np.ones(len(self._hashes), bool)
        is_consecutive_repeat[
            run_offsets(row_indices(self._offsets), self._hashes)[:-1]
        ] = False
        is_short = self._words.ends - self._words.starts <= _SHORT_WORD_BYTES
        n_letters = self._bytes[:, [_LOWER, _UPPER, _WIDE]].sum(axis=1)
        return np.column_stack(
            [
                self._bytes[:, [_SYMBOL, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _OTHER]]
                / n_chars[:, None],
                n_letters / n_chars,
                row_sums(is_short, self._offsets) / n_words,
                row_sums(is_consecutive_repeat, self._offsets) / n_words,
                self.n_repeat_words / n_words,
                np.log(n_chars / n_words),
                np.log1p(self.n_words),
            ]
        )


def mark_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items that duplicate an earlier item in the same row."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(_salt_hashes_by_row(hashes, row_indices(offsets)), return_index=True)[
            1
        ]
    ] = False
    return is_duplicate


def _count_bytes(words: Spans, offsets: np.ndarray) -> np.ndarray:
    byte_to_class = np.repeat(
        np.array([_OTHER, _CONTINUATION, _WIDE], np.uint8), [0x80, 0x40, 0x40]
    )
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_passages = len(offsets) - 1
    n_classes = _CONTINUATION + 1
    byte_offsets = np.append(words.starts, len(words.data))[offsets]
    flat_indices = np.repeat(np.arange(n_passages) * n_classes, np.diff(byte_offsets))
    flat_indices += byte_to_class.take(words.data[byte_offsets[0] :])
    return np.bincount(flat_indices, minlength=n_passages * n_classes).reshape(
        n_passages, n_classes
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same passage."""
    window_starts, keys = hash_windows(hashes, offsets, "1" * REPEAT_WINDOW)
    keys = _salt_hashes_by_row(keys, row_indices(offsets)[window_starts])
    sort_order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    covered = np.zeros(len(hashes), bool)
    covered[
        window_starts[sort_order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(covered, offsets)


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes + rows.view(np.uint64) * GOLDEN_GAMMA
