"""Tests for repairing and comparing a submission from an external system. The invalid lines are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from segue.jobs import handover
from tests.support import (
    run_reference_query,
    playlist,
    read_records,
    rows,
    sample_dir,
    get_track_uris,
    write_data_dir,
)

LINES = [
    "team_info,main",
    None,
    "# note",
    "\t001 , c,, a ,zz, c,D\r",
    "1, d",
    "+2, a",
    "2.0, a",
    "9" * 20 + ", a",
    "7, a",
    "3",
    "4, a, b, c, d",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset where each query's recommendations are a, b, c, d, excluding its seed tracks."""
    return write_data_dir(
        tmp_path_factory.mktemp("handover"),
        playlists=[playlist(pid, "a b c d".split()[:pid]) for pid in range(1, 5)],
        bulk_queries=[
            playlist(1, "a"),
            *(playlist(pid, None) for pid in (2, 3, 4)),
            playlist(5, "a b c d"),
        ],
        submission_lines=[(1 + 2 * i, line) for i, line in enumerate(LINES)],
    )


def test_repair_keeps_valid_tracks_and_quarantines_invalid_lines(
    strained, data_dir, tmp_path
):
    assert rows(
        handover.repair_submission(strained, data_dir, str(tmp_path), "head")
    ) == [
        (1, 1, 2, "c, b, d"),
        (2, 0, 4, "a, b, c, d"),
        (3, 0, 4, "a, b, c, d"),
        (4, 4, 0, "a, b, c, d"),
        (5, 0, 0, ""),
    ]
    text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("repaired/part-*"))
    )
    assert text.splitlines() == [
        "head",
        "1, c, b, d",
        *(f"{pid}, a, b, c, d" for pid in (2, 3, 4)),
    ]
    assert dict(
        rows(strained.read.parquet(f"{tmp_path}/set_aside"), "line_no", "status")
    ) == (
        dict.fromkeys([1, 3, 5, 11, 13, 15], "bad_pid")
        | {9: "repeated_pid", 17: "unknown_pid"}
    )


def test_comparison_matches_hand_computed_metrics(strained, data_dir):
    assert rows(handover.compare_submission(strained, data_dir)) == [
        (1, 4, 3, 1, 1, pytest.approx((0 + 1 / 2 + 1 / 3 + 1 / 4) / 4)),
        (2, 0, 4, 0, 1, 0),
        (3, 0, 4, 0, 1, 0),
        (4, 4, 4, 4, None, 1),
        (5, 0, 0, 0, None, 1),
    ]


def test_audit_counts_violations(spark, data_dir):
    assert rows(
        handover.audit_submission_lines(spark, data_dir),
        "pid",
        "n_lines",
        "n_repeats",
        "n_seeds",
    )[:2] == [
        (None, 5, 2, 0),
        (1, 2, 1, 1),
    ]


def test_repair_and_comparison_match_python_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    submitted_by_pid = {}
    expected_repair = []
    expected_comparison = []
    for record in sorted(
        read_records(data_dir, "submission_lines"), key=lambda record: record["line_no"]
    ):
        pid, *tracks = (
            field.strip(" \t\r") for field in (record["line"] or "").split(",")
        )
        if re.fullmatch("-?[0-9]+", pid):
            submitted_by_pid.setdefault(
                int(pid), list(dict.fromkeys(filter(None, tracks)))
            )
    known_tracks = {
        track
        for record in read_records(data_dir, "playlists")
        for track in get_track_uris(record)
    }
    queries = pq.read_table(f"{data_dir}/bulk_queries.parquet")
    recs = (
        run_reference_query("recommend_tracks", data_dir, query_playlists=queries)
        .to_pandas()
        .sort_values("pos")
    )

    for query in queries.sort_by("pid").to_pylist():
        submitted, recomputed = submitted_by_pid.get(query["pid"], []), list(
            recs.track_uri[recs.pid == query["pid"]]
        )
        valid_tracks = [
            track
            for track in submitted
            if track in known_tracks and track not in get_track_uris(query)
        ][:500]
        repaired = list(dict.fromkeys(valid_tracks + recomputed))[:500]
        expected_repair.append(
            (
                query["pid"],
                len(valid_tracks),
                len(repaired) - len(valid_tracks),
                ", ".join(repaired),
            )
        )

        submitted = submitted[:500]
        depths = range(1, max(len(submitted), len(recomputed)) + 1)
        first_diff = next(
            (depth for depth in depths if submitted[:depth] != recomputed[:depth]), None
        )
        overlap = (
            sum(len({*submitted[:d]} & {*recomputed[:d]}) / d for d in depths)
            / len(depths)
            if depths
            else 1
        )
        n_shared = len({*submitted} & {*recomputed})
        expected_comparison.append(
            (
                query["pid"],
                len(submitted),
                len(recomputed),
                n_shared,
                first_diff,
                pytest.approx(overlap, rel=1e-11),
            )
        )
    assert rows(handover.repair_submission(spark, data_dir)) == expected_repair
    assert rows(handover.compare_submission(spark, data_dir)) == expected_comparison
