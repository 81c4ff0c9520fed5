"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from segue.llm import jobs
from segue.llm.__main__ import main
from segue.llm.byte_bpe import ByteBpe
from segue.llm.token_counts import count_tokens, find_frequent_pre_tokens
from tests.llm.plain import (
    index_by_id,
    documents,
    rank_encoder,
    load_sample_texts,
    with_edge_case_texts,
)
from tests.support import final_plan, make_df, sample_dir


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0\u2028\u3000▁ā'sé1.😀€",
        "the",
        "'ll",
        "ing",
    ]
    random_texts = {
        -i: "".join(rng.choices(fragments, k=rng.randrange(25))) for i in range(1, 2000)
    }
    return with_edge_case_texts(load_sample_texts() | random_texts)


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, jobs.resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("frequent", [None, []])
def test_token_counts_match_sentencepiece_without_shuffle(spark, texts, frequent):
    path = jobs.resolve_vocabulary_path("piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(documents(spark, texts), path, frequent)
    sizes = {
        doc_id: (len((text or "").encode()), len(encoder.encode(text or "")))
        for doc_id, text in texts.items()
    }
    assert index_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == {
        i: (*n, n[1] > 4096) for i, n in sizes.items()
    }
    assert "Exchange" not in final_plan(counts_df)


def test_frequent_pre_tokens_are_aggregated_across_partitions(spark):
    docs = documents(
        spark, {doc_id: f"the own{doc_id} of the" for doc_id in range(50)}
    ).repartition(5)
    assert find_frequent_pre_tokens(docs, size=2) == [b" of", b" the"]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, texts):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = texts | {-5000: "".join(f"a{character}'s" for character in characters)}
    actual = index_by_id(
        codec.decode(codec.encode(documents(spark, texts))), "ids", "decoded"
    )
    assert actual == {
        i: (rank_encoder().encode_ordinary(text or ""), text or "")
        for i, text in texts.items()
    }


def test_encodes_with_alternate_rank_file(spark, texts):
    name = "byte_bpe_multi_50k.tiktoken"
    actual = index_by_id(
        ByteBpe(spark, jobs.resolve_vocabulary_path(name)).encode(
            documents(spark, texts)
        ),
        "ids",
    )
    assert actual == {
        doc_id: rank_encoder(name).encode_ordinary(text or "")
        for doc_id, text in texts.items()
    }


def test_offsets_match_huggingface_tokenizers(spark, codec, texts):
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    actual = index_by_id(
        codec.encode(
            documents(spark, texts).filter("doc_id NOT BETWEEN 9 AND 999"), ["offsets"]
        ),
        "offsets",
    )
    assert actual == {
        doc_id: tokenizer.encode(texts[doc_id] or "").offsets for doc_id in actual
    }


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(spark, codec):
    ids = rank_encoder().encode_ordinary("a😀")
    cases = [ids, ids[:-1], [ids[0], None, -1, 10**6], [], None]
    ids_df = make_df(spark, "doc_id bigint, ids array<int>", enumerate(cases))
    assert index_by_id(codec.decode(ids_df), "decoded") == {
        0: "a😀",
        1: "a\ufffd",
        2: "a" + "\ufffd" * 3,
        3: "",
        4: "",
    }


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark):
    def compute_digests(text):
        ids = np.array(rank_encoder().encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = index_by_id(
        jobs.token_round_trip(spark, sample_dir("sf0.001")),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_digests(text) for doc_id, text in load_sample_texts().items()
    }


def test_cli_runs_job(spark, tmp_path):
    main(
        [
            "token_counts",
            "--data",
            sample_dir("sf0.001"),
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    expected = {
        doc_id: len(text.encode()) for doc_id, text in load_sample_texts().items()
    }
    assert index_by_id(spark.read.parquet(f"{tmp_path}/counts"), "n_bytes") == expected
