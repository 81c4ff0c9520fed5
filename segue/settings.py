"""Tunable recommender parameters and their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

NUMERATOR = 1_000_000
POOL_SIZE = 750
LIST_LENGTH = 500

# Exact factors must fit in a 64-bit fixed-point value with six decimal places.
_MAX_NUMERATOR = 10**12

SIGNALS = ("neighborhood", "title", "popularity", "album", "artist")

# Each signal's score is divided by its divisor before the scores are summed.
DEFAULT_DIVISORS = {"neighborhood": 1, "title": 4, "popularity": 500}
ALL_DIVISORS = {**DEFAULT_DIVISORS, "album": 1, "artist": 1}


@dataclass(frozen=True)
class Settings:
    """Recommender configuration.

    Attributes:
        numerator: a track's rarity factor is this value divided by the number of playlists containing the track.
        pool_size: number of most frequent tracks eligible for a popularity score.
        list_length: maximum number of recommendations per query; also the score of the most popular track.
        divisors: maps each enabled signal to its divisor in the blend.
        clean_titles: whether links and punctuation are stripped from titles before they are compared.
    """

    numerator: int = NUMERATOR
    pool_size: int = POOL_SIZE
    list_length: int = LIST_LENGTH
    divisors: Mapping[str, float] = field(default_factory=DEFAULT_DIVISORS.copy)
    clean_titles: bool = False

    def __post_init__(self) -> None:
        for name in ("numerator", "pool_size", "list_length"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(f"{name} must be a positive integer, not {value!r}")
        if self.numerator > _MAX_NUMERATOR:
            raise ValueError(f"numerator must not exceed {_MAX_NUMERATOR:,}")
        if not self.divisors:
            raise ValueError("at least one signal must be switched on")
        for signal, divisor in self.divisors.items():
            if signal not in SIGNALS:
                raise ValueError(
                    f"unknown signal {signal!r}; choose from {', '.join(SIGNALS)}"
                )
            if divisor <= 0:
                raise ValueError(
                    f"the divisor of {signal} must be positive, not {divisor!r}"
                )
