"""Cleaning and tokenization of playlist titles. Only ASCII whitespace is treated as whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Removed in order: a leading retweet marker, URLs, and anything other than letters, digits and whitespace.
_NOISE_PATTERNS = (r"^rt ", r"https?://\S+", r"[^a-z0-9\s]+")


def cleaned(title: Column | str) -> Column:
    """Lowercase the title and strip the retweet marker, URLs, punctuation and non-ASCII characters."""
    text = F.lower(title)
    for pattern in _NOISE_PATTERNS:
        text = F.regexp_replace(text, pattern, "")
    return text


def tokens(title: Column | str) -> Column:
    """Split the lowercased title on whitespace, preserving punctuation."""
    return F.regexp_extract_all(F.lower(title), F.lit(r"\S+"), 0)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")
