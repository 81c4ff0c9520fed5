"""Accuracy checks that compare the approximate and ML jobs against exact results."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa

from segue.jobs.definitions import SqlDefinitions
from segue.settings import SIGNALS
from tests.support import (
    run_reference_query,
    open_database,
    read_records,
    get_track_uris,
)


def query(data_dir: str, sql: str, *relations: str, **tables: pa.Table) -> pd.DataFrame:
    """Run SQL against ``data_dir``, the SQL definitions named in ``relations`` and any extra ``tables``."""
    with open_database(data_dir, **tables) as database:
        for name in relations:
            database.execute(
                f"CREATE TABLE {name} AS {SqlDefinitions().statement(name)}"
            )
        return database.sql(sql).df()


def check_ranking(result: pa.Table, score_col: str) -> None:
    """Assert that each query's tracks are unique and ranked from 1 by descending score, then by URI."""
    ordered = result.to_pandas().sort_values(
        ["pid", score_col, "track_uri"], ascending=[True, False, True]
    )
    assert np.isfinite(ordered[score_col]).all()
    assert (ordered.groupby("pid").cumcount() + 1 == ordered["pos"]).all()
    assert not ordered.duplicated(["pid", "track_uri"]).any()


def check_playlist_counts(result: pa.Table, data_dir: str) -> None:
    sql = """
        SELECT abs(n_playlists - exact) AS error, exact FROM result FULL JOIN (
            SELECT track_uri, count(DISTINCT pid) AS exact
            FROM (FROM memberships UNION SELECT pid, track_uri FROM track_adds WHERE track_uri IS NOT NULL)
            GROUP BY ALL
        ) USING (track_uri)"""
    comparison = query(data_dir, sql, "memberships", result=result)
    assert comparison.error.notna().all()
    assert (comparison.error <= np.maximum(0.05 * comparison.exact, 1)).mean() >= 0.99
    assert (comparison.error <= np.maximum(0.15 * comparison.exact, 3)).all()


def check_popular_pool(
    result: pa.Table, data_dir: str, num_counters: int, pool_size: int
) -> None:
    counts = (
        run_reference_query("corpus_entries", data_dir)
        .to_pandas()
        .track_uri.value_counts()
    )
    estimates = result.to_pandas().set_index("track_uri").n
    tolerance = counts.sum() / num_counters
    assert len(estimates) == min(pool_size, len(counts))
    assert (estimates - counts[estimates.index]).abs().max() <= tolerance
    assert (
        counts.drop(estimates.index) <= counts[estimates.index].min() + 2 * tolerance
    ).all()


def check_neighborhood_capture(result: pa.Table, data_dir: str) -> pd.DataFrame:
    sql = """
        WITH exact AS (
            SELECT pid, track_uri, weight AS w, row_number() OVER (PARTITION BY pid ORDER BY weight DESC) AS place
            FROM neighborhood_scores ANTI JOIN seeds USING (pid, track_uri)
        )
        SELECT sum(w) FILTER (pos <= 10) / sum(w) FILTER (place <= 10) AS top_10,
               sum(w) FILTER (pos <= 500) / sum(w) FILTER (place <= 500) AS top_500,
               sum(weight) / sum(w) FILTER (pos <= 500) AS scale,
               count(*) - count(w) AS strangers
        FROM exact FULL JOIN result USING (pid, track_uri) GROUP BY pid"""
    metrics = query(data_dir, sql, "neighborhood_scores", "seeds", result=result)
    check_ranking(result, "weight")
    for capture_ratio in (metrics.top_10, metrics.top_500):
        assert capture_ratio.mean() >= 0.95 and (capture_ratio >= 0.7).all()
    assert metrics.scale.between(0.75, 1.25).all() and not metrics.strangers.any()
    return metrics


def similar_playlist_recall(result: pa.Table, data_dir: str) -> float:
    sql = """
        WITH exact AS (
            SELECT a.pid, b.pid AS other_pid, sum(factor) AS s
            FROM corpus_entries a JOIN corpus_entries b USING (track_uri) JOIN track_rarity_factors USING (track_uri)
            WHERE a.pid != b.pid GROUP BY ALL
        ), bars AS (SELECT pid, least(count(*), 10) AS k, list_min(max(s, 10)) AS bar FROM exact GROUP BY ALL)
        SELECT count(*) FILTER (s >= bar * (1 - 1e-9)) / (SELECT sum(k) FROM bars) AS recall,
               max(abs(coalesce(s, 0) / similarity - 1)) AS error
        FROM result LEFT JOIN exact USING (pid, other_pid) LEFT JOIN bars USING (pid)"""
    recall, error = query(
        data_dir, sql, "corpus_entries", "track_rarity_factors", result=result
    ).iloc[0]
    pairs = result.to_pandas()
    assert (
        error < 1e-9
        and pairs.groupby("pid").size().max() <= 10
        and not pairs.duplicated(["pid", "other_pid"]).any()
    )
    return recall


def check_percentiles(result: pa.Table, data_dir: str) -> None:
    assert result.num_rows == 4 * len(SIGNALS)
    weights = {
        signal: np.sort(
            run_reference_query(f"{signal}_scores", data_dir)["weight"].to_numpy()
        )
        for signal in SIGNALS
    }
    for row in result.to_pylist():
        exact = weights[row["signal_name"]]
        lower_rank, upper_rank = np.searchsorted(
            exact, [row["weight"] * (1 - 1e-10), row["weight"] * (1 + 1e-10)]
        )
        tolerance = 0.001 * len(exact) + 1
        assert row["n"] == len(exact) and lower_rank < upper_rank
        assert (
            lower_rank + 1 - tolerance
            <= len(exact) * row["percentile"] / 100
            <= upper_rank + tolerance
        )


def mean_ndcg(rankings: pa.Table, data_dir: str) -> float:
    sql = """
        SELECT coalesce(sum(1 / log2(pos + 1) / perfect_gain), 0) AS ndcg
        FROM truth SEMI JOIN lists scored USING (pid) LEFT JOIN lists USING (pid, track_uri) GROUP BY pid"""
    return query(data_dir, sql, "truth", lists=rankings).ndcg.mean()


def gain_over_popularity(
    result: pa.Table, data_dir: str, scored_pids: set[int]
) -> float:
    """Assert that only ``scored_pids`` get full lists of unseen corpus tracks; return NDCG relative to popularity."""
    check_ranking(result, "score")
    catalog = {
        track
        for record in read_records(data_dir, "playlists")
        for track in get_track_uris(record)
    }
    recommended = defaultdict(set)
    for row in result.to_pylist():
        recommended[row["pid"]].add(row["track_uri"])
    for record in read_records(data_dir, "query_playlists"):
        unseen = (
            catalog - set(get_track_uris(record))
            if record["pid"] in scored_pids
            else set()
        )
        assert recommended[record["pid"]] <= unseen and len(
            recommended[record["pid"]]
        ) == min(500, len(unseen))
    sql = """
        SELECT pid, track_uri, row_number() OVER (PARTITION BY pid ORDER BY weight DESC, track_uri) AS pos
        FROM popularity_scores SEMI JOIN result USING (pid) QUALIFY pos <= 500"""
    baseline = pa.Table.from_pandas(
        query(data_dir, sql, "popularity_scores", result=result)
    )
    return mean_ndcg(result, data_dir) / mean_ndcg(baseline, data_dir)


def excess_log_loss(result: pa.Table, data_dir: str) -> float:
    """Return the relative gap between the coefficients' L2-regularized log loss and the Newton's method optimum."""
    features = ", ".join(
        f"coalesce(max(share) FILTER (signal = '{signal}'), 0) AS {signal}"
        for signal in SIGNALS
    )
    sql = f"""
        SELECT (max(n_truth) IS NOT NULL)::INT AS label, 1 AS intercept, {features}
        FROM (
            SELECT pid, track_uri, signal, weight / max(weight) OVER (PARTITION BY pid, signal) AS share
            FROM unseen_signals SEMI JOIN recommend_all_signals USING (pid, track_uri) SEMI JOIN truth USING (pid)
        ) LEFT JOIN truth USING (pid, track_uri) GROUP BY pid, track_uri"""
    examples = query(data_dir, sql, "unseen_signals", "recommend_all_signals", "truth")
    names = ["intercept", *SIGNALS]
    x = examples[names].to_numpy(float)
    y = examples.label.to_numpy()
    penalty = np.array([0, *[1e-4] * len(SIGNALS)])

    def objective(w: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty @ w**2

    optimum = np.zeros(len(names))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimum))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalty)
        optimum -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 2 * penalty * optimum
        )
    coefficients = result.to_pandas().set_index("feature").coefficient
    assert len(coefficients) == len(names)
    return objective(coefficients[names].to_numpy()) / objective(optimum) - 1


def check_reranking(result: pa.Table, data_dir: str) -> float:
    baseline = run_reference_query("recommend_all_signals", data_dir)
    keys = [("pid", "ascending"), ("track_uri", "ascending")]
    assert (
        result.sort_by(keys)["track_uri"].to_pylist()
        == baseline.sort_by(keys)["track_uri"].to_pylist()
    )
    check_ranking(result, "probability")
    sql = """
        SELECT probability AS p, (n_truth IS NOT NULL)::INT AS y
        FROM result SEMI JOIN truth judged USING (pid) LEFT JOIN truth USING (pid, track_uri)"""
    labeled = query(data_dir, sql, "truth", result=result)

    def log_loss(p) -> float:
        return -np.mean(labeled.y * np.log(p) + (1 - labeled.y) * np.log(1 - p))

    assert labeled.p.between(0, 1, inclusive="neither").all() and log_loss(
        labeled.p
    ) < log_loss(labeled.y.mean())
    gain = mean_ndcg(result, data_dir) / mean_ndcg(baseline, data_dir)
    assert gain >= 0.95
    return gain


def embedding_margin(result: pa.Table, data_dir: str) -> float:
    """Return the mean cosine similarity of adjacent tracks minus the mean over all track pairs."""
    counts = (
        run_reference_query("corpus_entries", data_dir)
        .to_pandas()
        .track_uri.value_counts()
    )
    table = result.to_pandas().set_index("track_uri")
    vectors = np.stack(table.embedding).astype(float)
    assert table.n.to_dict() == counts[counts >= 5].to_dict() and vectors.shape == (
        sum(counts >= 5),
        32,
    )
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-3)
    transitions = run_reference_query("transitions", data_dir).to_pandas()
    transitions = transitions[
        transitions.track_uri.isin(table.index) & transitions.next_uri.isin(table.index)
    ]
    src_vectors, dst_vectors = (
        vectors[table.index.get_indexer(transitions[col])]
        for col in ("track_uri", "next_uri")
    )
    mean_similarity = (np.sum(vectors.sum(axis=0) ** 2) - len(vectors)) / (
        len(vectors) * (len(vectors) - 1)
    )
    return (
        np.average((src_vectors * dst_vectors).sum(axis=1), weights=transitions.n)
        - mean_similarity
    )
