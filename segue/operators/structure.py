"""Graph analysis of the corpus: connected components, the bipartite core and community detection."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions import lists
from segue.operators.entries import memberships
from segue.operators.joins import Resident, sized_join, skew_join
from segue.operators.numbering import numbered_memberships, numbered_tracks
from segue.operators.partitioning import repartition_by_keys
from segue.operators.similarity import closest_by_cosine, shared_playlists
from segue.sources.tables import store_table
from segue.workspace import (
    LoopState,
    materialize_and_select,
    new_scratch_path,
    materialize,
    get_measured_size,
)

_PASSES_BY_ID = 3


def connected_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the nodes of undirected ``edges`` ``(a, b)``; connected nodes share a root.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is assigned to the node with the lowest
    hash among itself and its neighbours, and the process repeats on the contracted graph. Each pass removes a
    constant fraction of the nodes on average, so even a long chain needs only O(log n) passes. The first passes
    compare raw ids, which immediately collapses the star graphs centred on a minimum id that callers typically pass.
    """
    loop_state = LoopState("contraction")
    edges, _ = loop_state.renew(_normalize_edges(edges))
    levels = []
    while get_measured_size(edges).rows:
        neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        rank_template = (
            "{}" if len(levels) < _PASSES_BY_ID else f"xxhash64({{}}, {len(levels)})"
        )
        min_neighbors = neighbors.groupBy("node").agg(
            F.expr(f"min_by(other, {rank_template.format('other')}) AS other")
        )
        parent_expr = f"if({rank_template.format('other')} < {rank_template.format('node')}, other, node)"
        parents = materialize(
            min_neighbors.selectExpr("node", f"{parent_expr} AS root")
        )
        levels.append(parents)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges,
                materialize_and_select(
                    parents, f"node AS {endpoint}", f"root AS new_{endpoint}"
                ),
                endpoint,
                costly=True,
            )
        edges, _ = loop_state.renew(
            _normalize_edges(edges.selectExpr("new_a AS a", "new_b AS b"))
        )

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for parents in reversed(levels):
        with_ancestors = skew_join(
            parents,
            materialize_and_select(roots, "node AS root", "root AS higher"),
            "root",
            "left",
        )
        roots = with_ancestors.selectExpr("node", "coalesce(higher, root) AS root")
    return roots


def find_playlist_components(playlists: DataFrame) -> DataFrame:
    """Return ``(pid, component, n_playlists, n_tracks)``: connected components of playlists linked by shared tracks.

    A component is identified by its smallest pid. Each playlist containing a track is linked to the smallest pid
    containing that track, which gives the same connectivity as linking all pairs.
    """
    playlist_tracks = memberships(playlists)
    min_pids = materialize(
        playlist_tracks.groupBy("track_uri").agg(F.min("pid").alias("first"))
    )
    roots = connected_roots(
        skew_join(playlist_tracks, min_pids, "track_uri").selectExpr(
            "pid AS a", "first AS b"
        )
    )
    new_track_counts = min_pids.groupBy(F.col("first").alias("pid")).count()
    assignments = materialize(
        playlists.select("pid")
        .join(roots.withColumnRenamed("node", "pid"), "pid", "left")
        .join(new_track_counts, "pid", "left")
        .selectExpr(
            "pid", "coalesce(root, pid) AS root", "coalesce(count, 0) AS new_tracks"
        )
    )
    components = assignments.groupBy("root").agg(
        F.min("pid").alias("component"),
        F.count("*").alias("n_playlists"),
        F.sum("new_tracks").alias("n_tracks"),
    )
    return skew_join(assignments, components, "root").select(
        "pid", "component", "n_playlists", "n_tracks"
    )


def find_bipartite_core(
    playlists: DataFrame, min_tracks: int = 5, min_playlists: int = 5
) -> DataFrame:
    """The largest set of pairs ``(pid, track_uri)`` in which every playlist and every track has enough of them.

    Weak tracks, and then the playlists that they leave short, are peeled off until none is left. The pairs are stored
    once, with the degrees of both ends. A step follows only the nodes that fell in the step before, and writes only
    what their neighbours lose.
    """
    spark = playlists.sparkSession
    eligible_playlists = playlists.filter(F.size(lists.track_set()) >= min_tracks)
    tracks = numbered_tracks(eligible_playlists)
    edges = numbered_memberships(eligible_playlists, tracks)
    degree_slack = {
        "pid": F.col("n_tracks") - min_tracks,
        "track": F.col("n_playlists") - min_playlists,
    }
    scratch_path = new_scratch_path(spark, "losses")

    def read_decrements(side: str, step: int | str = "*") -> DataFrame:
        return spark.read.schema(f"{side} bigint, lost bigint, falls boolean").parquet(
            f"{scratch_path}/{side}/{step}"
        )

    removed_nodes = materialize(
        tracks.filter(degree_slack["track"] < 0).select("track")
    )
    with Resident(edges, "track") as edges_by_track, Resident(
        edges, "pid"
    ) as edges_by_playlist:
        for step, (side, keyed_edges) in enumerate(
            cycle([("pid", edges_by_track), ("track", edges_by_playlist)])
        ):
            if step >= len(degree_slack) and not get_measured_size(removed_nodes).rows:
                break
            decrements = (
                keyed_edges.join(removed_nodes, "semi")
                .groupBy(side, degree_slack[side].alias("spare"))
                .agg(F.count("*").alias("lost"))
            )
            if step >= len(degree_slack):
                decrements = materialize(decrements)
                prior_decrements = (
                    sized_join(read_decrements(side), decrements, side, "semi")
                    .groupBy(side)
                    .agg(F.sum("lost").alias("before"))
                )
                decrements = decrements.join(prior_decrements, side, "left").withColumn(
                    "spare", F.expr("spare - coalesce(before, 0)")
                )
            with_removal_flag = decrements.selectExpr(
                side, "lost", "spare BETWEEN 0 AND lost - 1 AS falls"
            )
            store_table(with_removal_flag, f"{scratch_path}/{side}/{step}")
            removed_nodes = materialize(
                read_decrements(side, step).filter("falls").select(side)
            )

    core = edges.filter(degree_slack["track"] >= 0)
    for side in degree_slack:
        core = skew_join(
            core, read_decrements(side).filter("falls").select(side), side, "anti"
        )
    return skew_join(
        core, materialize_and_select(tracks, "track", "track_uri"), "track", costly=True
    ).select("pid", "track_uri")


def detect_track_communities(
    playlists: DataFrame, iterations: int = 10, hub_degree: int = 100_000
) -> DataFrame:
    """Return ``(track_uri, community, n_tracks)`` using label propagation among similar tracks.

    All tracks synchronously adopt the label with the most votes, breaking ties by smallest label. A neighbour's vote
    is weighted by the number of shared playlists. Each track has a self-loop with its maximum edge weight, which
    prevents labels from oscillating between two neighbours.

    A track's votes are aggregated in one task, which emits only the top label. Votes for tracks with more than
    ``hub_degree`` neighbours are salted, and all their partial sums are merged afterwards.
    """
    cooccurrence = shared_playlists(playlists, lists.track_set())
    expand_edges_expr = "stack(4, id, other_id, other_id, id, id, id, other_id, other_id) AS (id, voter)"
    directed_edges = closest_by_cosine(cooccurrence).selectExpr(
        expand_edges_expr, "bigint(overlap) AS votes"
    )
    edge_weights = materialize(
        directed_edges.groupBy("id", "voter").agg(F.max("votes").alias("votes"))
    )
    hubs = (
        edge_weights.groupBy("id")
        .agg(F.ceil(F.count("*") / hub_degree).alias("n_salts"))
        .filter("n_salts > 1")
    )
    salted = skew_join(edge_weights, hubs, "id", "left").withColumn(
        "salt", F.expr("pmod(xxhash64(voter), n_salts)")
    )
    total_votes = F.sum("votes").alias("votes")
    top_label = F.expr("min(struct(-votes, label)).label AS label")

    labels = materialize(cooccurrence.catalog.selectExpr("id", "id AS label"))
    with Resident(salted.drop("n_salts"), "voter") as edges:
        for _ in range(iterations):
            label_votes = edges.join(
                materialize_and_select(labels, "id AS voter", "label")
            ).drop("voter")
            partial_sums = (
                repartition_by_keys(
                    label_votes,
                    "id",
                    "salt",
                    grows_to=get_measured_size(edge_weights).rows,
                )
                .groupBy("id", "salt", "label")
                .agg(total_votes)
            )
            candidates = partial_sums.groupBy(
                "id", "salt", F.expr("nvl2(salt, label, NULL) AS undecided")
            ).agg(top_label, total_votes)
            labels = materialize(
                candidates.groupBy("id", "label")
                .agg(total_votes)
                .groupBy("id")
                .agg(top_label)
            )

    sizes = labels.groupBy("label").agg(F.count("*").alias("n_tracks"))
    communities = sizes.join(
        cooccurrence.catalog.selectExpr("id AS label", "item AS community"), "label"
    )
    members = labels.join(
        cooccurrence.catalog.selectExpr("id", "item AS track_uri"), "id"
    )
    return skew_join(members, communities, "label", costly=True).select(
        "track_uri", "community", "n_tracks"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
