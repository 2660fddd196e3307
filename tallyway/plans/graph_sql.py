"""DuckDB reference queries for the exact graph reports, over views named after the input tables."""


def best_routes_cte(
    name: str,
    edges: str,
    sources: str = "SELECT 'N0' AS node",
    ties_from_start: bool = False,
) -> str:
    """Build a recursive CTE of the shortest paths from each source. Assumes no negative cycles."""
    tie_breaker = "path" if ties_from_start else "path.list_reverse()"
    return f"""
{name}(source, node, cost, hops, path) USING KEY (source, node) AS (
    SELECT node, node, 0::BIGINT, 0, [node] FROM ({sources})
    UNION ALL
    SELECT offer.* FROM (
        SELECT r.source, e.dst AS node, r.cost + e.weight AS cost, r.hops + 1 AS hops,
               list_append(r.path, e.dst) AS path
        FROM {name} r JOIN ({edges}) e ON e.src = r.node AND e.src <> e.dst) offer
    LEFT JOIN recurring.{name} held ON held.source = offer.source AND held.node = offer.node
    WHERE held.node IS NULL
       OR (offer.cost, offer.hops, offer.{tie_breaker}) < (held.cost, held.hops, held.{tie_breaker})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY offer.source, offer.node ORDER BY offer.cost, offer.hops, offer.{tie_breaker}))"""


# Reusable CTE fragments.
VERTICES = "vertices AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"

_GRAPH = f"""
edges AS (
    SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL),
{VERTICES}"""

_SOURCES = "SELECT node FROM vertices SEMI JOIN route_sources USING (node)"

_SHORT_ROUTES = f"""{_GRAPH},
walk(node, hops, cost, path) AS (
    SELECT 'N0', 0, 0::BIGINT, ['N0']
    UNION ALL
    SELECT dst, hops + 1, cost + weight, list_append(path, dst)
    FROM walk JOIN edges ON src = node WHERE hops < 4 AND NOT list_contains(path, dst)),
routes AS (SELECT *, array_to_string(path, '-') AS text FROM walk WHERE hops > 0)"""

_MERGED = f"""{_GRAPH},
deciding AS (
    SELECT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND (change_kind = 'remove' OR change_kind = 'set' AND weight IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT src, dst, min(weight) AS weight, NULL::BIGINT AS change_id
    FROM edges ANTI JOIN deciding USING (src, dst) GROUP BY src, dst
    UNION ALL SELECT src, dst, weight, change_id FROM deciding WHERE change_kind = 'set')"""

REPORT = """
SELECT node, coalesce(cost, -1) AS cost, coalesce(array_to_string(path, '-'), '') AS path
FROM vertices LEFT JOIN best USING (node) WHERE node <> 'N0'"""

EDGES_INGEST = """
WITH fields AS (SELECT line_id, string_split(rtrim(line, ','), ',') AS f FROM edge_lines),
checked AS (
    SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                   WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INT) IS NOT NULL
                   THEN 'ok' ELSE 'bad_weight' END AS status
    FROM fields)
SELECT line_id, status, if(status = 'ok', f[1], NULL) AS src, if(status = 'ok', f[2], NULL) AS dst,
       if(status = 'ok', try_cast(f[3] AS BIGINT), NULL) AS weight
FROM checked"""

EDGES_MERGE = f"WITH {_MERGED} SELECT * FROM merged"

GRAPH_ADJACENCY = f"""
WITH {_GRAPH}
SELECT node, count(dst) AS out_degree,
       coalesce(string_agg('(' || dst || ', ' || weight || ')', ', ' ORDER BY dst, weight), '')
           AS out_edges
FROM vertices LEFT JOIN edges ON src = node GROUP BY node"""

VERTEX_DEGREES = f"""
WITH {_GRAPH}
SELECT node,
       (SELECT count(*) FROM edges WHERE src = node) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = node) AS in_degree,
       (SELECT count(DISTINCT dst) FROM edges WHERE src = node AND src <> dst) AS n_successors,
       (SELECT count(DISTINCT src) FROM edges WHERE dst = node AND src <> dst) AS n_predecessors,
       (SELECT count(*) FROM edges WHERE src = node AND src = dst) AS n_self_loops
FROM vertices"""

SIMPLE_ROUTES = (
    f"WITH RECURSIVE {_SHORT_ROUTES} SELECT node, hops, cost, text AS path FROM routes"
)

ROUTES_BY_DESTINATION = f"""
WITH RECURSIVE {_SHORT_ROUTES}
SELECT node, count(*) AS n_routes, min(cost) AS min_cost, max(cost) AS max_cost,
       string_agg(cost || ':' || text, ';' ORDER BY cost, hops, text) AS routes
FROM routes GROUP BY node"""

CHEAPEST_WITHIN_HOPS = f"""
WITH RECURSIVE {_SHORT_ROUTES},
best AS (
    FROM routes QUALIFY row_number() OVER (PARTITION BY node ORDER BY cost, hops, path) = 1)
SELECT node, cost IS NOT NULL AS reached, coalesce(cost, -1) AS cost, coalesce(text, '') AS path
FROM vertices LEFT JOIN best USING (node) WHERE node <> 'N0'"""

SHORTEST_PATHS = (
    f"WITH RECURSIVE {_GRAPH}, {best_routes_cte('best', 'FROM edges')} {REPORT}"
)

SHORTEST_PATHS_RESUME = f"""
WITH RECURSIVE {_GRAPH}, {best_routes_cte("best", "FROM edges", ties_from_start=True)}
SELECT node, coalesce(cost, -1) AS cost, hops, coalesce(array_to_string(path, '-'), '') AS path
FROM vertices LEFT JOIN best USING (node) WHERE node <> 'N0'"""

SHORTEST_PATHS_REFRESH = f"""
WITH RECURSIVE {_MERGED},
{best_routes_cte("earlier", "FROM edges")},
{best_routes_cte("later", "FROM merged")},
ends AS (SELECT node FROM vertices UNION SELECT unnest([src, dst]) FROM merged)
SELECT node, earlier.cost AS old_cost, later.cost AS new_cost
FROM ends LEFT JOIN earlier USING (node) LEFT JOIN later USING (node) WHERE node <> 'N0'"""

ROUTE_AUDIT_JOB = f"""
WITH RECURSIVE {_MERGED},
{best_routes_cte("earlier", "FROM edges", ties_from_start=True)},
{best_routes_cte("later", "FROM merged")},
legs AS (SELECT node, cost, unnest(path[:-2]) AS src, unnest(path[2:]) AS dst FROM earlier),
priced AS (
    SELECT node, cost AS reported_cost,
           if(count(weight) = count(*), sum(weight)::BIGINT, NULL) AS current_cost
    FROM legs LEFT JOIN merged USING (src, dst) GROUP BY node, cost)
SELECT priced.*, CASE WHEN current_cost IS NULL THEN 'broken' WHEN cost < current_cost THEN 'beaten'
                      WHEN current_cost <> reported_cost THEN 'mispriced' ELSE 'ok' END AS verdict
FROM priced LEFT JOIN later USING (node)"""

SHORTEST_PATHS_MANY_SOURCES = f"""
WITH RECURSIVE {_GRAPH}, {best_routes_cte("best", "FROM edges", _SOURCES)}
SELECT source, node, cost, array_to_string(path, '-') AS path FROM best WHERE node <> source"""

NEAREST_SOURCE = f"""
WITH RECURSIVE
edges AS (SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0),
{VERTICES}, {best_routes_cte("best", "FROM edges", _SOURCES)}
SELECT node, source, coalesce(cost, -1) AS cost FROM vertices LEFT JOIN best USING (node)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY best.cost, source) = 1"""

ROUND_TRIP_COSTS = f"""
WITH RECURSIVE {_GRAPH},
{best_routes_cte("outward", "FROM edges")},
{best_routes_cte("homeward", "SELECT dst AS src, src AS dst, weight FROM edges")}
SELECT node, outward.cost AS out_cost, homeward.cost AS back_cost,
       outward.cost + homeward.cost AS round_cost
FROM vertices LEFT JOIN outward USING (node) LEFT JOIN homeward USING (node) WHERE node <> 'N0'"""

HOP_DISTANCES = f"""
WITH RECURSIVE {_GRAPH}, {best_routes_cte("best", "SELECT src, dst, 1 AS weight FROM edges")}
SELECT node, coalesce(hops, -1) AS hops FROM vertices LEFT JOIN best USING (node)
WHERE node <> 'N0'"""

CLOSURE_IMPACT = f"""
WITH RECURSIVE {_GRAPH},
{best_routes_cte("earlier", "FROM edges")},
{best_routes_cte("later", "FROM edges WHERE dst <> 'N10'")}
SELECT node, earlier.cost AS old_cost, later.cost AS new_cost
FROM earlier LEFT JOIN later USING (node)
WHERE node NOT IN ('N0', 'N10') AND later.cost IS DISTINCT FROM earlier.cost"""

TRIANGLE_COUNTS = f"""
WITH {_GRAPH},
links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS corner
    FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b),
ends AS (SELECT unnest([a, b]) AS corner FROM links),
counts AS (
    SELECT node, (SELECT count(*) FROM ends WHERE corner = node) AS n_neighbours,
           (SELECT count(*) FROM corners WHERE corner = node) AS n_triangles
    FROM vertices)
SELECT *, if(n_neighbours < 2, 0, n_triangles / (n_neighbours * (n_neighbours - 1) / 2))
          AS clustering
FROM counts"""
