"""Rarity (inverse playlist frequency) factors in floating-point and fixed-point form.

Floating-point sums depend on the order of their terms, and the rounding differences can change a ranking.
Weights used for ranking are therefore computed as decimals, so results do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_DECIMAL_TYPE = "decimal(38, 6)"
MILLION = 10**6

_INT64_MAX = 2**63 - 1


def rarity(n_playlists: str, numerator: int) -> Column:
    """Divide ``numerator`` by the playlist count in the named column, returning null if the count is 0."""
    return F.try_divide(F.lit(float(numerator)), n_playlists)


def rarity_in_millionths(n_playlists: str, numerator: int | str) -> Column:
    """Return :func:`rarity` truncated to integer millionths.

    This is the fastest exact representation, but it is only safe for sums known to fit in 64 bits.
    """
    return F.expr(f"bigint({numerator}) * {MILLION} div `{n_playlists}`")


def exact_rarity(n_playlists: str, numerator: int | str) -> Column:
    """Return :func:`rarity` truncated to six decimal places. ``numerator`` may be a SQL expression."""
    return (rarity_in_millionths(n_playlists, numerator) * F.expr("0.000001BD")).cast(
        "decimal(19, 6)"
    )


def weight_desc_sort_keys(df: DataFrame, weight_col: str) -> list[Column]:
    """Return sort keys that order a weight column descending.

    Sorting decodes a high-precision decimal on every comparison. Its integer and fractional parts give the same
    order and each fit in a machine word, so only weights outside that range are compared as full decimals.
    """
    data_type = df.schema[weight_col].dataType
    if not isinstance(data_type, DecimalType) or data_type.scale != 6:
        return [F.desc(weight_col)]
    weight = F.col(weight_col)
    fits_int64 = weight.between(1 - _INT64_MAX, _INT64_MAX - 1)
    integer_part = (
        F.when(fits_int64, weight.cast("long"))
        .when(weight > 0, _INT64_MAX)
        .when(weight < 0, -_INT64_MAX)
    )
    fractional_part = F.when(
        fits_int64, (weight - weight.cast("long")).cast("decimal(6, 6)")
    )
    return [
        integer_part.desc(),
        fractional_part.desc(),
        F.when(~fits_int64, weight).desc(),
    ]
