"""Small synthetic versions of all tables, covering nulls, duplicates, ties and text edge cases."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import entry, playlist

# The generated date range spans the start of US daylight saving time.
START = datetime(2024, 3, 8, tzinfo=UTC)

# Includes IDs that differ only by case, the empty string, and two IDs whose code point and UTF-16 sort orders differ.
TRACKS = ["hit", "Hit", "", "～", "\U0001f3b5", *(f"t{i:02}" for i in range(35))]
TITLES = [
    None,
    "",
    " \t\x0b",
    "run run RUN",
    "Running Songs",
    "runs!",
    "RT Best Mix!",
    "rt rt chill",
    "chill",
    "chill",
    "Chill\nvibes",
    "chill out",
    "chil",
    "chiil songs",
    "cihll",
    "chill🔥",
    "mom’s party",
    "PARTIES",
    "x-mas",
    "christmas",
    "see https://example.com/a?b=1 now",
    "http:// café",
    "café",
    "going up",
    "노래 모음집",
    "the tbt",
    "throwback",
    "love " * 500,
]


def tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    corpus = [
        _random_playlist(rng, pid, modified_at=_random_timestamp(rng))
        for pid in range(-3, 60)
    ]
    corpus += [
        playlist(60, None, "chill"),
        playlist(61, [], "chill"),
        playlist(62, [None, entry(None, "album1", "artist1")], "chill"),
        playlist(63, "island1 island2", "island"),
        playlist(64, "island2 island3 island3"),
        playlist(65, "alone alone", "chill"),
        *(playlist(pid, "t30 t31 t32 t33 t34 hit", "chill") for pid in range(70, 76)),
        playlist(2**62, ["t01"] * 40 + ["t02"]),
    ]
    queries = [
        _random_playlist(rng, pid, num_samples=rng.choice([None, 0, 5]))
        for pid in range(-2, 14)
    ]
    queries += [
        playlist(100, None),
        playlist(101, [], "chill chill songs", num_samples=0),
        playlist(102, "unknown unknown", "running", num_samples=2),
        playlist(103, "alone", "chill"),
        playlist(104, [entry("t03", "album0", "artist0")] * 2, "unheard"),
        playlist(105, TRACKS),
    ]
    query_ids = [query["pid"] for query in queries]
    track_choices = [*TRACKS, None, "unknown"]
    return {
        "playlists": corpus,
        "query_playlists": queries,
        "holdout_tracks": [
            (rng.choice([*query_ids[2:], 999]), rng.choice(track_choices))
            for _ in range(150)
        ],
        "extra_scores": [
            (
                rng.choice([*query_ids[:3], None, 999]),
                rng.choice(track_choices),
                "radio",
                weight,
            )
            for weight in rng.choices([None, -5, 0, 1, 1, 9_000_000_000_000], k=300)
        ],
        "title_lexicon": [
            ("the", None),
            ("songs", None),
            ("x-mas", "Christmas"),
            ("tbt", "throwback"),
            ("throwback", "oldies"),
            ("up", "running"),
        ],
        "playlist_revisions": _random_revisions(rng),
        "track_adds": _adds(rng),
        "slice_files": _random_files(rng, "slice", range(25)),
        "query_files": _random_files(rng, "queries", range(8)),
        "orders": [
            (
                key,
                rng.choice([*range(12), None]),
                rng.choice([None, datetime(2020, 1, 1), datetime(2021, 1, 1)]),
            )
            for key in range(60)
        ],
        "lineitem": [
            (rng.randrange(55), rng.choice([*range(30), 0, 0, 0, None]))
            for _ in range(220)
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice([None, START, START + timedelta(days=1)])


def _random_entry(rng: random.Random) -> dict:
    track_index = min(rng.randrange(len(TRACKS)), rng.randrange(len(TRACKS)))
    track = rng.choices([TRACKS[track_index], None], [20, 1])[0]
    album = rng.choices([f"album{track_index // 4}", "compilation", None], [8, 1, 1])[0]
    artist = rng.choices([f"artist{track_index // 9}", "", None], [8, 1, 1])[0]
    return entry(track, album, None if track_index > 27 else artist)


def _random_playlist(rng: random.Random, pid: int | None, **fields) -> dict:
    tracks = [
        _random_entry(rng) if rng.random() > 0.05 else None
        for _ in range(rng.randrange(1, 15))
    ]
    return playlist(pid, tracks, rng.choice(TITLES), **fields)


def _random_revisions(rng: random.Random) -> list[dict]:
    revisions = [
        _random_playlist(
            rng,
            rng.choice([*range(10), 63, 65, 200, 201, 202]),
            revision_id=i - 5,
            deleted=rng.random() < 0.3,
            modified_at=START + timedelta(days=rng.randrange(-1, 3)),
            received_at=START,
        )
        for i in range(45)
    ]
    return revisions + revisions[:5]


def _adds(rng: random.Random) -> list[dict]:
    events = []
    for add_id in range(160):
        # Exact 30-minute gaps and one-day delays exercise the session timeout and late-arrival boundaries.
        offset = timedelta(
            days=rng.randrange(4),
            minutes=30 * rng.randrange(5),
            seconds=rng.randrange(2),
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=-1),
                timedelta(days=1),
                timedelta(days=1, seconds=1),
            ]
        )
        events.append(
            {
                "add_id": add_id,
                "pid": rng.choice([1, 1, 2, 60, 300]),
                **(
                    _random_entry(rng)
                    if add_id % 10
                    else entry("new release", None, "artist0")
                ),
                "added_at": START + offset if add_id % 17 else None,
                "received_at": START + offset + delay,
            }
        )
    return events + events[:20]


def _random_files(rng: random.Random, prefix: str, pids: range) -> list[tuple]:
    def make_json(indent: int | None) -> str:
        playlists = [
            _random_playlist(rng, rng.choice([*pids, None]), num_samples=3, extra=[1])
            for _ in pids
        ]
        return json.dumps(
            {"info": {}, "playlists": [*playlists, None, {}, {"pid": 1}]}, indent=indent
        )

    # The last five payloads are deliberately malformed or contain no data.
    payloads = [
        make_json(2),
        make_json(None),
        make_json(1).replace("\n", "\r\n"),
        '{"playlists": []}',
        make_json(2)[:-30],
        '{"info": {}}',
        " \n",
        "",
        None,
    ]
    return [(f"{prefix}.{i * 5}.json", payload) for i, payload in enumerate(payloads)]
