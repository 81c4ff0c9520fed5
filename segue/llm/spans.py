"""Tokenize batches of text into word and line byte ranges without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    counts_to_offsets,
    row_indices,
    run_offsets,
)

WHITESPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans:
    """Byte ranges ``starts:ends`` in the UTF-8 buffer ``data``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        offsets: np.ndarray,
    ):
        self.data = data
        self.starts = starts
        self.ends = ends
        self.offsets = offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per span by summing its mixed 8-byte blocks, each salted with its distance to the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        block_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        n_blocks = np.maximum((self.ends - self.starts + 7) >> 3, 1)
        block_offsets = counts_to_offsets(n_blocks)
        block_starts = np.repeat(
            self.starts - 8 * block_offsets[:-1], n_blocks
        ) + np.arange(0, 8 * block_offsets[-1], 8)
        remaining_bytes = np.repeat(self.ends, n_blocks) - block_starts
        blocks = (
            block_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        blocks += (remaining_bytes + 1).view(np.uint64) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(blocks), block_offsets[:-1])

    def pieces(self, selection: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[selection].tolist(), self.ends[selection].tolist()
            )
        ]


def split_words(texts: pa.Array) -> Spans:
    """Split texts into words on ASCII whitespace."""
    data, text_offsets = _concat_with_newlines(texts)
    return _mask_to_spans(
        data,
        text_offsets,
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))),
    )


def split_normalized_words(texts: pa.Array) -> Spans:
    """Split texts into lowercase alphanumeric words, treating ASCII, Latin-1 and general punctuation as whitespace."""
    data, text_offsets = _concat_with_newlines(pc.utf8_lower(texts))
    is_word_byte = np.arange(256) >= 0x80
    is_word_byte[list((string.ascii_lowercase + string.digits).encode())] = True
    word_mask = is_word_byte.take(data)
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    word_mask[latin1_starts[:, None] + np.arange(2)] = False
    word_mask[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = False
    return _mask_to_spans(data, text_offsets, word_mask)


def split_lines(words: Spans) -> tuple[Spans, np.ndarray]:
    """Return the non-blank lines, trimmed of surrounding whitespace, and their offsets into ``words``."""
    words_after_breaks = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    word_offsets = np.concatenate([[0], words_after_breaks])
    word_offsets = word_offsets[run_offsets(word_offsets)[:-1]]
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    return (
        Spans(words.data, starts, ends, np.searchsorted(word_offsets, words.offsets)),
        word_offsets,
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, mask: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window within a row, skipping positions where ``mask`` is ``0``."""
    n_windows = max(len(hashes) - len(mask) + 1, 0)
    combined = np.full(n_windows, int(mask, 2) % 2**64, np.uint64)
    for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    rows = row_indices(offsets)
    window_starts = np.flatnonzero(rows[:n_windows] == rows[len(mask) - 1 :])
    return window_starts, mix64(combined[window_starts])


def _concat_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts with a newline after each, returning the byte buffer and each text's offset."""
    return from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def _mask_to_spans(
    data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray
) -> Spans:
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))
