"""Byte-level BPE encoding and decoding over Arrow batches, using the ``tokenizers`` library.

The library represents each byte as a printable character. The rank file is translated to that alphabet to build the
model, and decoding inverts the mapping. Both operations are map-only and need no shuffle.
"""

import base64
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from segue.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    from_binary_array,
    from_list_array,
    counts_to_offsets,
    run_offsets,
)
from segue.llm.frames import text_udf, sanitize_text, with_struct_fields

_COLUMN_TYPES = {
    "ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: int, end: int>>",
    "decoded_bytes": "binary",
}
_SLICE_BYTES = 2_200_000
_CHUNKS_PER_CALL = 1024
_IDS_PER_CALL = 1 << 20

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3")


def build_byte_alphabet() -> str:
    """Map each byte to itself if it is visible in Latin-1, otherwise to the next unused code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


class ByteBpe:
    """Tokenizer built from a rank file with one Base64 token and its id per line. Ids must be contiguous from 0.

    Texts are split with the GPT-2 pattern, and there are no special tokens. Executors do not need access to the file.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        entries = (
            line.rpartition(b" ")
            for line in Path(ranks_path).read_bytes().splitlines()
            if line
        )
        alphabet = build_byte_alphabet()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
            for token, _, rank in entries
        }
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in tokens] != list(
            range(len(tokens))
        ) or not ranks.keys() >= set(alphabet):
            raise ValueError(
                "the ranks must count from 0 without gaps, and cover every single byte"
            )
        candidate_merges = (
            (token[:i], token[i:]) for token in tokens for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidate_merges
            if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        pieces = [
            *(token.translate(char_to_byte).encode("latin-1") for token in tokens),
            "\ufffd".encode(),
        ]
        # Each worker deserializes a broadcast once and caches it, so its tasks share one tokenizer.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, pa.array(pieces, pa.binary()))
        )

    def encode(self, docs: DataFrame, columns: Sequence[str] = ("ids",)) -> DataFrame:
        """Tokenize ``docs`` without truncation and add the requested ``columns``; null or empty text yields no tokens.

        * ``ids``: token ids, also available as ``packed_ids`` in little-endian 32-bit format.
        * ``offsets``: each token's code point range. A character split across tokens is included in each of their ranges.
        * ``decoded_bytes``: same as in :meth:`decode`, but without a second Python worker per task.
        """
        column_builders = {
            "ids": lambda texts, ids: ids,
            "packed_ids": lambda texts, ids: to_binary_array(
                ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
            ),
            "offsets": self._offsets,
            "decoded_bytes": lambda texts, ids: self._decode(ids),
        }

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return to_struct_array(
                **{name: column_builders[name](texts, ids) for name in columns}
            )

        schema = ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
        return with_struct_fields(
            docs, text_udf(encode_batch, schema, _SLICE_BYTES)(sanitize_text())
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the ``ids`` column, adding the raw ``decoded_bytes`` and the ``decoded`` text.

        Bytes are concatenated before UTF-8 decoding, so a character may span tokens. Truncated characters (e.g. at
        the edge of a token window) and null or unknown ids decode to U+FFFD. A null list is treated as empty.
        """

        @F.arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            slice_offsets = run_offsets(
                counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[:-1]
                // _IDS_PER_CALL
            )
            return pa.concat_arrays(
                [
                    self._decode(ids[start:end])
                    for start, end in pairwise(slice_offsets.tolist())
                ]
            )

        decoded = df.withColumn("decoded_bytes", decode_batch("ids"))
        return decoded.withColumn(
            "decoded", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
        )

    @property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._shared.value[0]

    @property
    def _pieces(self) -> pa.Array:
        """Token bytes indexed by id; the last entry is the replacement for unknown ids."""
        return self._shared.value[1]

    def _byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return counts_to_offsets(np.diff(from_binary_array(self._pieces)[1])[ids])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct chunk once. Chunks end before a word's leading space, always a GPT-2 match boundary."""
        data, text_offsets = from_binary_array(texts)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_indices[~np.isin(data[space_indices + 1], _WHITESPACE_LEAD_BYTES)]
        ] = is_boundary[text_offsets] = True
        chunk_byte_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, chunk_byte_offsets)
            .view(pa.string())
            .dictionary_encode()
        )

        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(chunks.dictionary), _CHUNKS_PER_CALL):
            chunk_batch = (
                chunks.dictionary[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [chunk_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        ids_by_chunk = to_list_array(
            ids,
            np.searchsorted(
                self._byte_bounds(ids), from_binary_array(chunks.dictionary)[1]
            ),
        )
        ids, chunk_token_offsets = from_list_array(ids_by_chunk.take(chunks.indices))
        return to_list_array(
            ids, chunk_token_offsets[np.searchsorted(chunk_byte_offsets, text_offsets)]
        )

    def _offsets(self, texts: pa.Array, id_lists: pa.ListArray) -> pa.ListArray:
        (data, text_offsets), (ids, offsets) = from_binary_array(
            texts
        ), from_list_array(id_lists)
        char_offsets = counts_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        byte_offsets = self._byte_bounds(ids)
        text_start = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        start = char_offsets[byte_offsets[:-1] + 1] - 1
        end = char_offsets[byte_offsets[1:]]
        return to_list_array(
            to_struct_array(start=start - text_start, end=end - text_start), offsets
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        (ids, offsets), unknown_id = from_list_array(id_lists), len(self._pieces) - 1
        piece_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = from_binary_array(self._pieces.take(piece_ids))
        return to_binary_array(data, byte_offsets[offsets])
