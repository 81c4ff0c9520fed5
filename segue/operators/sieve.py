"""Bloom filters for per-row key membership tests, without exploding arrays as a join would require."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.operators.joins import fits_broadcast, skew_join
from segue.workspace import materialize, get_measured_size

_MIN_WORDS, _MAX_WORDS = 1 << 8, 1 << 20


def bloom_prefilter(
    df: DataFrame, values: Column, keys_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose ``values`` array contains a ``key`` from ``keys_df``, plus a few false positives.

    ``df`` is not shuffled. The keys are sent to tasks as a Bloom filter of at most 8 MB, so the false positive
    rate rises above a million keys.
    """
    with_filter, may_match = _attach_bloom_filter(df, values, keys_df, key)
    return with_filter.filter(may_match).drop("_sieve")


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the row's ``key`` is definitely not in ``keys_df``."""
    with_filter, may_match = _attach_bloom_filter(df, F.array(key), keys_df, key)
    return with_filter.withColumn(output_col, may_match).drop("_sieve")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys_df``, shuffling only rows that may match; ``df`` may be scanned twice."""
    keys_df, first_key = materialize(keys_df), keys_df.columns[0]
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "anti")
    with_filter, may_match = _attach_bloom_filter(
        df,
        F.array(F.col(first_key).try_cast(keys_df.schema[first_key].dataType)),
        keys_df,
        first_key,
    )
    false_positives = (
        with_filter.filter(may_match)
        .drop("_sieve")
        .join(keys_df.hint("merge"), keys_df.columns, "anti")
    )
    return false_positives.unionByName(with_filter.filter(~may_match).drop("_sieve"))


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a much larger ``lookup_df``, prefiltered to reduce the shuffle."""
    lookup_df = materialize(lookup_df)
    if not fits_broadcast(lookup_df):
        lookup_df = bloom_prefilter(
            lookup_df, F.array(key), df.select(key).distinct(), key
        )
    return skew_join(df, lookup_df, key)


def _attach_bloom_filter(
    df: DataFrame, values: Column, keys_df: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return ``df`` with the keys' Bloom filter as ``_sieve``, and a predicate testing if any of ``values`` may match."""
    keys_df = materialize(keys_df)
    n_words = min(max(get_measured_size(keys_df).rows, _MIN_WORDS), _MAX_WORDS)

    def get_word_index(value: Column) -> Column:
        return F.pmod(F.hash(value), F.lit(n_words))

    def get_bitmask(value: Column) -> Column:
        """Return a nonzero mask with about one in eight bits set."""
        hash1, hash2, hash3 = (F.xxhash64(value, F.lit(seed)) for seed in range(3))
        return hash1.bitwiseAND(hash2).bitwiseAND(hash3).bitwiseOR(1)

    def might_contain(value: Column) -> Column:
        return (
            get_bitmask(value).bitwiseAND(
                F.bitwise_not(F.col("_sieve")[get_word_index(value)])
            )
            == 0
        )

    zero_words = keys_df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitmasks = zero_words.union(
        keys_df.select(get_word_index(F.col(key)), get_bitmask(F.col(key)))
    )
    words = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return df.withColumn("_sieve", bloom_filter), F.exists(values, might_contain)
