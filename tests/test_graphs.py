"""Compare the graph jobs with brute-force Python implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from segue.operators import structure
from segue.operators.structure import find_bipartite_core, find_playlist_components
from tests import odd_rows
from tests.support import (
    make_df,
    playlist,
    read_records,
    rows,
    sample_dir,
    get_track_uris,
)


def track_sets(records):
    return {record["pid"]: set(get_track_uris(record)) for record in records}


def brute_force_components(records):
    components = []
    for pid, tracks in track_sets(records).items():
        connected = [component for component in components if component[1] & tracks]
        merged = {pid}.union(*(pids for pids, _ in connected)), tracks.union(
            *(uris for _, uris in connected)
        )
        components = [
            component for component in components if component not in connected
        ] + [merged]
    return sorted(
        (pid, min(pids), len(pids), len(tracks))
        for pids, tracks in components
        for pid in pids
    )


def brute_force_core(records, min_degree):
    edges = {
        (pid, track) for pid, tracks in track_sets(records).items() for track in tracks
    }
    while True:
        degrees = Counter(vertex for edge in edges for vertex in edge)
        remaining_edges = {
            edge
            for edge in edges
            if all(degrees[vertex] >= min_degree for vertex in edge)
        }
        if remaining_edges == edges:
            return sorted(edges)
        edges = remaining_edges


def test_components_on_edge_case_rows(strained):
    records = odd_rows.tables()["playlists"]
    assert rows(
        find_playlist_components(make_df(strained, "playlists", records))
    ) == brute_force_components(records)


def test_components_follow_long_chains(spark):
    pids = random.Random(1).sample(range(10_000), 300)
    records = [
        playlist(pid, f"t{i} t{i + 1}") for i, pid in enumerate(pids) if i != 200
    ]
    assert rows(
        find_playlist_components(make_df(spark, "playlists", records))
    ) == brute_force_components(records)


def test_isolated_playlists_form_singleton_components(spark):
    records = [playlist(1, "a"), playlist(2, None), playlist(3, [None])]
    assert rows(find_playlist_components(make_df(spark, "playlists", records))) == [
        (1, 1, 1, 1),
        (2, 2, 1, 0),
        (3, 3, 1, 0),
    ]


def test_core_on_edge_case_rows(strained):
    records = odd_rows.tables()["playlists"]
    assert (
        rows(find_bipartite_core(make_df(strained, "playlists", records)))
        == brute_force_core(records, 5)
        != []
    )


def test_core_on_sample_data(spark):
    records = read_records(sample_dir("sf0.001"), "playlists")
    assert (
        rows(find_bipartite_core(make_df(spark, "playlists", records)))
        == brute_force_core(records, 5)
        != []
    )


def test_core_peeling_removes_chain_and_keeps_cycle(spark):
    chain = [playlist(i, f"c{i} c{i + 1}") for i in range(24)]
    cycle = [playlist(100 + i, f"r{i} r{(i + 1) % 3}") for i in range(3)]
    assert rows(
        find_bipartite_core(make_df(spark, "playlists", chain + cycle), 2, 2)
    ) == brute_force_core(cycle, 2)
    assert rows(find_bipartite_core(make_df(spark, "playlists", cycle))) == []


def test_core_peeling_writes_only_removals(spark, monkeypatch):
    row_counts = []
    original_store_table = structure.store_table
    monkeypatch.setattr(
        structure,
        "store_table",
        lambda *args: row_counts.append(original_store_table(*args).count()),
    )
    biclique = [playlist(pid, "a b c d") for pid in range(100)]
    tail = [playlist(-1, "a x"), playlist(-2, "x y")]
    assert rows(
        find_bipartite_core(make_df(spark, "playlists", biclique + tail), 2, 2)
    ) == brute_force_core(biclique, 2)
    assert max(row_counts) <= 2
