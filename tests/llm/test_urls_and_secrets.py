"""Test URL filtering and secret scanning. All URLs and credentials here are fake test data."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from segue.llm import jobs
from segue.llm.bloom import BloomFilter
from segue.llm.url_filter import classify_urls
from segue.sources.tables import store_table
from tests.llm.plain import load_sample_texts
from tests.support import final_plan, make_df, rows

URL_CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "https://A.Example.ORG/es/1?x=/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
    (
        "http://listed.example.com/fr/1",
        "listed.example.com",
        "/fr/1",
        "com/fr/",
        "allow",
    ),
    (
        "https://me@WWW.example.net:443//p/?b=2&utm_x=1&a=1#top",
        "me@www.example.net:443",
        "//p/",
        None,
        "block",
    ),
    ("https://example.net/p?a=1", "example.net", "/p", None, "allow"),
]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).select(F.xxhash64("id").alias("hash"))
    bloom = BloomFilter(
        spark.range(20_000).select(F.xxhash64("id").alias("hash")), max_blocks=10_000
    )
    hit_indices = bloom.probe(hashes.toArrow()["hash"].to_numpy())
    assert (hit_indices[:20_000] == np.arange(20_000)).all() and len(
        hit_indices
    ) < 20_050


def test_rules_take_precedence_over_blocklist(spark):
    pages = make_df(
        spark,
        "page_id int, url string",
        [(page_id, case[0]) for page_id, case in enumerate(URL_CASES)],
    )
    blocklist = make_df(
        spark,
        "url string",
        zip([None, "junk", URL_CASES[9][0], *["http://example.net/p?a=1&b=2"] * 2]),
    )
    actual = rows(
        classify_urls(pages, jobs.URL_RULES, blocklist),
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == URL_CASES


def test_join_removes_false_positives_from_saturated_bloom_filter(strained):
    url_expr = "'http://example.net/' || if(id % 3 = 0, 0, id) AS url"
    pages = strained.range(3000).selectExpr("id", url_expr)
    blocklist = strained.range(0, 3000, 10).selectExpr(url_expr)
    classified_df = classify_urls(pages, {}, blocklist, bloom_blocks=8)
    assert rows(classified_df, "id", "verdict") == [
        (i, "allow" if i % 3 and i % 10 else "block") for i in range(3000)
    ]
    assert "ShuffledHashJoin" in final_plan(classified_df)
