"""Reference checks for rating reports, based on set operations and optimality conditions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice
from statistics import fmean

from tallyway.plans.ratings_sql import CURRENT, OVERLAPS
from tests.brute_force.graph import modularity
from tests.support import assert_estimates_close, assert_rows_equal


def _read_current_ratings(db):
    """Return the current ``(user, item, rating)`` rows in arrival order."""
    query = (
        f"WITH {CURRENT} SELECT user_id, item_id, rating FROM latest ORDER BY rating_id"
    )
    return db.sql(query).fetchall()


def _query_overlaps(db, query):
    return db.sql(f"WITH {OVERLAPS} {query}").fetchall()


def _split_train_holdout(db):
    ratings = _read_current_ratings(db)
    counts_by_user = Counter(user for user, _, _ in ratings)
    latest_by_user = {row[0]: row for row in ratings if counts_by_user[row[0]] >= 5}
    return [row for row in ratings if latest_by_user.get(row[0]) != row], list(
        latest_by_user.values()
    )


def check_frequent_movie_sets(rows, db):
    item_raters = _query_overlaps(
        db, "SELECT item_id, list(user_id) FROM rated GROUP BY 1 ORDER BY 1"
    )
    min_support = max(
        10, math.ceil(len({user for _, users in item_raters for user in users}) / 2000)
    )

    def mine_itemsets(prefix, extensions):
        frequent = [
            (item, users) for item, users in extensions if len(users) >= min_support
        ]
        for index, (item, users) in enumerate(frequent):
            if prefix:
                yield "::".join([*prefix, item]), len(prefix) + 1, len(users)
            yield from mine_itemsets(
                [*prefix, item], [(i, users & u) for i, u in frequent[index + 1 :]]
            )

    assert_rows_equal(
        rows, mine_itemsets([], [(item, set(users)) for item, users in item_raters])
    )


def check_approx_distinct_raters(rows, db):
    expected = db.sql("""
        SELECT item_id, period, count(DISTINCT user_id) FROM (
            SELECT *, unnest([make_timestamp(epoch_us(rated_at)).strftime('%Y-%m'), 'all']) period
            FROM movie_ratings)
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(rows) == len(expected)
    assert_estimates_close(
        {row[:2]: row[2] for row in rows}, {row[:2]: row[2] for row in expected}, 0.05
    )


def check_approx_co_rated_partners(rows, db):
    query = """
        SELECT item_id, count(other) FROM audience LEFT JOIN overlap USING (item_id) GROUP BY ALL"""
    assert_estimates_close(dict(rows), dict(_query_overlaps(db, query)), 0.05)


def _assert_high_recall(rows, expected):
    """Assert that every reported row is correct and recall is at least 90%."""
    reported_pairs = {row[:2] for row in rows}
    assert_rows_equal(rows, [row for row in expected if row[:2] in reported_pairs])
    assert len(rows) >= 0.9 * len(expected)


def check_approx_similar_movies(rows, db):
    query = """
        SELECT item_id, other, n_shared / sqrt(n_own * n_other) AS cosine FROM overlap
        WHERE item_id < other AND least(n_own, n_other) >= 5 AND cosine >= 0.3"""
    _assert_high_recall(rows, _query_overlaps(db, query))


def check_approx_similar_users(rows, db):
    query = """,
        active AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM rated QUALIFY n >= 10)
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM active a JOIN active b ON a.item_id = b.item_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING jaccard >= 0.5"""
    _assert_high_recall(rows, _query_overlaps(db, query))


def check_rating_bias_model(rows, db):
    """Check that the gradient is zero, which implies optimality for a strictly convex objective."""
    ratings = _read_current_ratings(db)
    global_mean = fmean(rating for _, _, rating in ratings) if ratings else 0
    bias = {
        (kind, entity_id): adjusted - global_mean
        for kind, entity_id, _, adjusted in rows
    }
    counts, residuals = Counter(), Counter()
    for user, item, rating in ratings:
        for key in (("user", user), ("item", item)):
            counts[key] += 1
            residuals[key] += (
                rating - global_mean - bias["user", user] - bias["item", item]
            )
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, n) for key, n in counts.items()]
    )
    assert all(
        abs(residuals[key] - 5 * bias[key]) < 1e-8 * (n + 5)
        for key, n in counts.items()
    )


def check_movie_strengths(rows, db):
    """Check the maximum-likelihood condition: each movie's observed and expected wins are equal."""
    strength = {item: win_prob / (1 - win_prob) for item, _, _, win_prob in rows}
    expected_wins = {item: 10 * win_prob - 5 for item, _, _, win_prob in rows}
    wins, losses = Counter(), Counter()
    comparisons_query = f"""
        WITH {CURRENT} SELECT if(x > y, item_a, item_b), if(x > y, item_b, item_a), count(*)
        FROM co_rated WHERE x <> y GROUP BY ALL"""
    for winner, loser, n in db.sql(comparisons_query).fetchall():
        wins[winner] += n
        losses[loser] += n
        for item in (winner, loser):
            expected_wins[item] += (
                n * strength[item] / (strength[winner] + strength[loser])
            )
    items = {item for _, item, _ in _read_current_ratings(db)}
    assert_rows_equal(
        [row[:3] for row in rows], [(item, wins[item], losses[item]) for item in items]
    )
    assert all(
        abs(expected_wins[i] - wins[i]) < 1e-8 * (wins[i] + losses[i] + 10)
        for i in items
    )


def check_movie_clusters(rows, db):
    assert_rows_equal(
        [row[:2] for row in rows], _query_overlaps(db, "FROM audience WHERE n >= 5")
    )
    cluster_by_item = {item: cluster for item, _, cluster in rows}
    assert set(cluster_by_item.values()) <= set(range(12))
    pair_filter = "item_id < other AND least(n_own, n_other) >= 5"
    edges = _query_overlaps(
        db, f"SELECT item_id, other, n_shared FROM overlap WHERE {pair_filter}"
    )
    assert not edges or modularity(edges, cluster_by_item) >= 0.1


def check_rating_factor_model(rows, db):
    training, holdout = _split_train_holdout(db)
    assert_rows_equal([row[:3] for row in rows], holdout)
    ratings_by_item = defaultdict(list)
    for _, item, rating in training:
        ratings_by_item[item].append(rating)
    if rows:
        global_mean = fmean(rating for _, _, rating in training)
        item_means = {item: fmean(values) for item, values in ratings_by_item.items()}
        model_mse = fmean(
            (prediction - rating) ** 2 for _, _, rating, prediction in rows
        )
        baseline_mse = fmean(
            (item_means.get(item, global_mean) - rating) ** 2
            for _, item, rating in holdout
        )
        assert model_mse < baseline_mse


def check_learned_recommendations(rows, db):
    training, holdout = _split_train_holdout(db)
    seen_items = defaultdict(set)
    recommendations = defaultdict(list)
    for user, item, _ in training:
        seen_items[user].add(item)
    item_counts = Counter(item for _, item, _ in training)
    for user, rank, item, score in sorted(rows):
        assert rank == len(recommendations[user]) + 1 and math.isfinite(score)
        assert item in item_counts and item not in seen_items[user]
        assert all(
            item != prev_item and score <= prev_score
            for prev_item, prev_score in recommendations[user]
        )
        recommendations[user].append((item, score))
    assert all(
        len(recommendations[user]) == min(10, len(item_counts) - len(items))
        for user, items in seen_items.items()
    )

    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    model_hits = sum(item in dict(recommendations[user]) for user, item, _ in holdout)
    baseline_hits = sum(
        item
        in islice(
            (
                candidate
                for candidate in popular_items
                if candidate not in seen_items[user]
            ),
            10,
        )
        for user, item, _ in holdout
    )
    assert model_hits > baseline_hits or not holdout
