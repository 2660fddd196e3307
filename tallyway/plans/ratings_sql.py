"""Independent DuckDB reference queries for the exact rating reports. Views use the table names."""

from tallyway.plans.graph_sql import best_routes_cte

# Reusable CTEs.
FEED = """
feed_fields AS (SELECT line_id, string_split(line, '::') AS f FROM rating_lines),
feed AS (
    SELECT line_id, f[1] AS user_id, f[2] AS item_id, try_cast(f[3] AS INT) AS rating,
           if(regexp_full_match(f[4], '[0-9]{1,10}'), try_cast(f[4] AS BIGINT), NULL) AS seconds
    FROM feed_fields
    WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INT) IS NOT NULL)"""

LOG = """
log AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY item_id, rating NULLS FIRST) AS by_item,
           row_number() OVER (ORDER BY rating_id) AS by_arrival
    FROM movie_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

CURRENT = """
latest AS (
    SELECT user_id, item_id, arg_max(rating, rating_id) AS rating, max(rating_id) AS rating_id
    FROM movie_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL),
co_rated AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.rating::BIGINT AS x, b.rating::BIGINT AS y
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id < b.item_id)"""

OVERLAPS = """
rated AS (
    SELECT DISTINCT user_id, item_id FROM movie_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
audience AS (SELECT item_id, count(*) AS n FROM rated GROUP BY item_id),
overlap AS (
    SELECT a.item_id, b.item_id AS other, x.n AS n_own, y.n AS n_other, count(*) AS n_shared
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    JOIN audience x ON x.item_id = a.item_id JOIN audience y ON y.item_id = b.item_id
    GROUP BY ALL)"""

RATINGS_INGEST = f"""
WITH {FEED}
SELECT line_id,
       CASE WHEN rating IS NOT NULL THEN 'ok'
            WHEN list_max(f[3:]) <> '' THEN 'bad_rating' ELSE 'too_few_fields' END AS status,
       user_id, item_id, rating
FROM feed_fields LEFT JOIN feed USING (line_id)"""

RATINGS_UPSERT = f"""
WITH {FEED},
versions AS (
    SELECT user_id, item_id, rating, epoch_us(rated_at) AS micros, 'stored' AS origin,
           rating_id AS place
    FROM movie_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    UNION ALL SELECT user_id, item_id, rating, seconds * 1000000, 'feed', line_id FROM feed)
SELECT user_id, item_id, rating, make_timestamp(micros) AS rated_at, origin FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY micros DESC NULLS LAST, origin, place DESC)"""

CO_RATINGS_MERGE = f"""
WITH {FEED},
ratings AS (
    SELECT user_id, item_id, rating, true AS stored FROM movie_ratings WHERE rating IS NOT NULL
    UNION ALL SELECT user_id, item_id, rating, false FROM feed)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       count(*) FILTER (a.stored AND b.stored) AS old_entries, count(*) AS n_entries,
       sum(a.rating)::BIGINT AS sum_a, sum(b.rating)::BIGINT AS sum_b
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL"""

USER_BASKETS = f"""
WITH {LOG}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       string_agg(concat(item_id, ',', rating), ';' ORDER BY by_item) AS basket
FROM log GROUP BY user_id HAVING count(*) >= 2"""

PAIR_VOLUME_PROFILE = f"""
WITH {LOG},
sizes AS (
    SELECT basket_size, count(*) AS n_users,
           count(*) * basket_size * (basket_size - 1) // 2 AS n_pairs
    FROM (SELECT count(*) AS basket_size FROM log GROUP BY user_id) GROUP BY basket_size)
SELECT *, sum(n_pairs) OVER (ORDER BY basket_size DESC) / nullif(sum(n_pairs) OVER (), 0)
          AS tail_share
FROM sizes"""

RATING_PAIRS = f"""
WITH {LOG}
SELECT a.item_id AS item_a, b.item_id AS item_b, a.user_id,
       a.rating AS rating_a, b.rating AS rating_b
FROM log a JOIN log b ON a.user_id = b.user_id AND a.by_item < b.by_item"""

RATING_PAIRS_ARRIVAL = f"""
WITH {LOG}
SELECT least(a.item_id, b.item_id) AS item_a, greatest(a.item_id, b.item_id) AS item_b, a.user_id,
       a.rating AS first_rating, b.rating AS second_rating, a.item_id > b.item_id AS crossed
FROM log a JOIN log b ON a.user_id = b.user_id AND a.by_arrival < b.by_arrival"""

_RATERS = f"""
raters AS (
    SELECT item_a, item_b, concat('(', user_id, ', ', rating_a, ', ', rating_b, ')') AS entry,
           row_number() OVER (
               PARTITION BY item_a, item_b
               ORDER BY user_id DESC, rating_a DESC NULLS LAST, rating_b DESC NULLS LAST) AS place
    FROM ({RATING_PAIRS}))"""


def _rater_pages_sql(size: int) -> str:
    return f"""
WITH {_RATERS}
SELECT item_a, item_b, (place - 1) // {size} + 1 AS page, count(*) AS n_entries,
       '[' || string_agg(entry, ',' ORDER BY place) || ']' AS raters
FROM raters GROUP BY ALL"""


CO_RATINGS = _rater_pages_sql(100_000)

CO_RATING_PAGES = _rater_pages_sql(100)

RECONCILE_PAIR_TABLES = f"""
WITH records AS (
    SELECT 'missing' AS side, * FROM ({RATING_PAIRS})
    UNION ALL SELECT 'unexpected', * EXCLUDE (crossed) FROM ({RATING_PAIRS_ARRIVAL}))
SELECT * FROM records
WINDOW copies AS (PARTITION BY item_a, item_b, user_id, rating_a, rating_b)
QUALIFY min(side) OVER copies = max(side) OVER copies"""

MOVIE_RATING_SUMMARY = f"""
WITH {CURRENT}
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       median(rating::DOUBLE) AS median_rating
FROM latest GROUP BY item_id"""

MOVIE_PAIR_PREFERENCES = f"""
WITH {CURRENT}
SELECT item_a, item_b, count(*) AS n_raters, count(*) FILTER (x > y) AS n_prefer_a,
       count(*) FILTER (x < y) AS n_prefer_b, count(*) FILTER (x = y) AS n_tied,
       (sum(x) - sum(y)) / count(*) AS mean_difference
FROM co_rated GROUP BY ALL"""

MOVIE_SIMILARITY = f"""
WITH {CURRENT}
SELECT item_a, item_b, count(*) AS n_raters,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       sum(x * y) / nullif(sqrt(sum(x * x)::DOUBLE * sum(y * y)), 0) AS cosine
FROM co_rated GROUP BY item_a, item_b HAVING count(*) >= 2"""

SIMILAR_MOVIES = f"""
WITH {OVERLAPS},
scored AS (SELECT *, n_shared / (n_own + n_other - n_shared) AS jaccard FROM overlap)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, other))::INT AS pos,
       other AS other_item, n_shared, jaccard
FROM scored QUALIFY pos <= 10"""

MOVIE_ASSOCIATION_RULES = f"""
WITH {OVERLAPS}, everyone AS (SELECT count(DISTINCT user_id) FROM rated)
SELECT item_id AS if_item, other AS then_item, n_shared, n_shared / (FROM everyone) AS support,
       n_shared / n_own AS confidence, (n_shared / n_own) / (n_other / (FROM everyone)) AS lift
FROM overlap WHERE n_shared >= 5"""

USER_RECOMMENDATIONS = f"""
WITH {OVERLAPS},
neighbours AS (
    SELECT * FROM overlap
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n_shared DESC, other) <= 20),
scores AS (
    SELECT user_id, other AS item_id, sum(n_shared)::BIGINT AS score
    FROM rated JOIN neighbours USING (item_id) GROUP BY user_id, other)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS pos,
       item_id, score
FROM scores ANTI JOIN rated USING (user_id, item_id) QUALIFY pos <= 10"""

RECOMMENDATION_BACKTEST_JOB = f"""
WITH {FEED}, {OVERLAPS},
targets AS (
    SELECT DISTINCT user_id, item_id
    FROM feed ANTI JOIN rated USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM rated)),
tested AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
lists AS (
    SELECT 'co_rated' AS model, user_id, item_id, pos FROM ({USER_RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS pos
    FROM (FROM tested, audience) ANTI JOIN rated USING (user_id, item_id) QUALIFY pos <= 10)
SELECT model, user_id, n_targets, count(pos) AS n_hits,
       coalesce(sum(1 / log2(pos + 1)), 0)
           / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_targets))]) AS ndcg
FROM (SELECT *, unnest(['co_rated', 'popular']) AS model FROM tested)
LEFT JOIN (FROM lists SEMI JOIN targets USING (user_id, item_id)) USING (model, user_id)
GROUP BY model, user_id, n_targets"""

SLOPE_ONE_PREDICTIONS = f"""
WITH {CURRENT},
held_out AS (
    SELECT * FROM latest WINDOW own AS (PARTITION BY user_id)
    QUALIFY count(*) OVER own >= 5 AND rating_id = max(rating_id) OVER own),
training AS (SELECT * FROM latest ANTI JOIN held_out USING (rating_id)),
gaps AS (
    SELECT j.item_id AS j, i.item_id AS i, count(*) AS n, avg(j.rating::BIGINT - i.rating) AS d
    FROM training j JOIN training i USING (user_id) GROUP BY ALL)
SELECT h.user_id, h.item_id, h.rating, coalesce(sum(n), 0)::BIGINT AS support,
       sum(n * (t.rating + d)) / sum(n) AS prediction
FROM held_out h JOIN training t USING (user_id)
LEFT JOIN gaps ON gaps.j = h.item_id AND gaps.i = t.item_id
GROUP BY ALL"""

MOVIE_SIMILARITY_ROUTES = f"""
WITH RECURSIVE {OVERLAPS},
edges AS (
    SELECT item_id AS src, other AS dst, (n_own + n_other - n_shared) // n_shared AS weight
    FROM overlap WHERE n_shared >= 2),
most_rated AS (SELECT item_id AS node FROM audience ORDER BY n DESC, item_id LIMIT 1),
{best_routes_cte("best", "FROM edges", "FROM most_rated")}
SELECT item_id, coalesce(cost, -1) AS cost, coalesce(array_to_string(path, '-'), '') AS path
FROM audience LEFT JOIN best ON node = item_id WHERE item_id <> (FROM most_rated)"""
