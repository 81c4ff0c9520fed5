"""Plain Python reference implementations of the operators, and helpers for building small test corpora."""

import base64
import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from segue.llm.jobs import SQL_FOLDER, resolve_vocabulary_path
from tests.support import make_df, open_database, read_records, sample_dir

Texts = Mapping[int, str | None]

# GPT-2 pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "ONE",
    "  two  words  ",
    "a\x00b \x1c\x1f c\x85d\xa0e   f 　g  \xa0 h",
    "İSTANBUL ǅ Straße ΟΔΟΣ K é é",
    "日本語 の 文章 😀👩‍👩‍👧 \U0010ffff � ﻿",
    "▁ a▁ ▁▁b  ▁ Ё ā c <s> </s> <unk> <0x41> <|endoftext|>",
    "it's 'll  'S x'd\r\n\r\n 12 345.6 \n  indented\t\ttabs  \n",
    "x" * 5000 + " " * 700 + "y",
    "la " * 3000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Texts | Iterable[tuple]) -> DataFrame:
    records = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id bigint, text string", records)


def load_sample_texts(
    scale: str = "sf0.001", table: str = "documents"
) -> dict[int, str | None]:
    return {
        next(iter(record.values())): record["text"]
        for record in read_records(sample_dir(scale), table)
    }


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    with open_database(data_dir) as database:
        return database.sql((SQL_FOLDER / f"{job}.sql").read_text()).to_arrow_table()


def with_edge_case_texts(texts: Texts) -> dict[int, str | None]:
    return {**texts, **{10**12 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}}


def index_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def ngrams(items: list, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def duplicate_groups(texts: Texts, width: int, percent: int = 80) -> dict[int, tuple]:
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        shingles[doc_id] = (
            set(ngrams(words, min(width, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    component = {}
    for start in sorted(texts):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component:
                component[node] = start
                overlaps = Counter(
                    other for shingle in shingles[node] for other in postings[shingle]
                )
                frontier += [
                    o
                    for o, n in overlaps.items()
                    if 100 * n >= percent * (len(shingles[node]) + len(shingles[o]) - n)
                ]
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in texts
    }


def compute_backoff_scores(
    texts: Texts, order: int, training: Texts | None = None
) -> dict[int, tuple]:
    """Return ``(n_words, n_backoffs, n_unknown, log10_score)`` for each document.

    N-gram counts come from ``training`` if given, otherwise from all other texts (leave-one-out).
    """

    def count_ngrams(text: str | None) -> Counter:
        words = words_of(text, lower=True)
        return Counter(
            [gram for n in range(1, order + 1) for gram in ngrams(words, n)]
            + [()] * len(words)
        )

    counts, scores = Counter(), {}
    for text in (texts if training is None else training).values():
        counts.update(count_ngrams(text))
    for doc_id, text in texts.items():
        held_out, words = (
            count_ngrams(text) if training is None else Counter()
        ), words_of(text, lower=True)
        backoffs, unknown, score = 0, 0, 0.0
        for end in range(1, len(words) + 1):
            gram = tuple(words[max(end - order, 0) : end])
            while gram and counts[gram] == held_out[gram]:
                gram, backoffs = gram[1:], backoffs + 1
            unknown += not gram
            score += math.log10(
                (counts[gram] - held_out[gram] if gram else 1)
                / max(counts[gram[:-1]] - held_out[gram[:-1]], 1)
            )
        scores[doc_id] = (
            len(words),
            backoffs,
            unknown,
            score + backoffs * math.log10(0.4),
        )
    return scores


def removed_lines(
    texts: Texts, min_lines: int = 3, min_words: int = 50
) -> dict[int, list[int]]:
    """Return the indices of each document's duplicate lines, checking runs of up to ``min_lines + 3`` lines."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        lines = [
            line.strip(" \t\v\f\r")
            for line in (texts[doc_id] or "").split("\n")
            if words_of(line)
        ]
        word_counts = [len(words_of(line)) for line in lines]
        duplicate_indices = set()
        for length in range(1, min_lines + 4):
            for start, run in enumerate(ngrams(lines, length)):
                if run in seen and (
                    length >= min_lines
                    or sum(word_counts[start : start + length]) >= min_words
                ):
                    duplicate_indices.update(range(start, start + length))
                seen.add(run)
        removed[doc_id] = sorted(duplicate_indices)
    return removed


def find_contaminated_words(texts: Texts, items: Texts) -> dict[int, set[int]]:
    """Return the positions of the words in each document that overlap a benchmark item.

    Matches 13-word windows with at most two substitutions. Every such window contains an intact trigram,
    so trigram lookup finds all candidates.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[a-z0-9\xc0-῿⁀-\U0010ffff]+", (text or "").lower())

    anchors = defaultdict(list)
    leaked = {doc_id: set() for doc_id in texts}
    for item in (words for words in map(tokenize, items.values()) if len(words) >= 7):
        for position, gram in enumerate(ngrams(item, 3)):
            anchors[gram].append((tuple(item), position))
    for doc_id, text in texts.items():
        words = tokenize(text)
        for item, shift in {
            (item, i - pos)
            for i, gram in enumerate(ngrams(words, 3))
            for item, pos in anchors[gram]
        }:
            width, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
            for start in range(
                max(shift, 0), min(len(words), shift + len(item)) - width + 1
            ):
                if (
                    sum(
                        words[i] != item[i - shift] for i in range(start, start + width)
                    )
                    <= max_substitutions
                ):
                    leaked[doc_id].update(range(start, start + width))
    return leaked


def base_measures(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(ngrams(words, 5))
    repeated = len(
        {
            i + j
            for i, window in enumerate(ngrams(words, 5))
            if counts[window] > 1
            for j in range(5)
        }
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def rank_encoder(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    entries = (
        line.rpartition(b" ")
        for line in Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
