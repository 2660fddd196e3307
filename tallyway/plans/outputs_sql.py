"""DuckDB reference queries for the output checks, over views named after the input tables."""


def _parse_routes_sql(table: str) -> str:
    return f"""
    SELECT line_id, file_name, split_part(line, ',', 1) AS node,
           try_cast(split_part(line, ',', 2) AS BIGINT) AS cost, split_part(line, ',', 3) AS path
    FROM {table} WHERE regexp_full_match(line, '[^,]*,-?[0-9]{{1,18}},[^,]*')"""


def _extend_pairs_sql(pairs: str, keys: str) -> str:
    """Build SQL that extends ``pairs`` by joining unmatched lines on file, content and ``keys``."""
    return f"""
    WITH loose AS (
        SELECT *, row_number() OVER (PARTITION BY file_name, old, line ORDER BY pos) AS nth
        FROM placed ANTI JOIN (
            SELECT file_name, true AS old, a AS pos FROM {pairs}
            UNION ALL SELECT file_name, false, b FROM {pairs}) USING (file_name, old, pos))
    FROM {pairs} UNION ALL
    SELECT file_name, o.pos, n.pos
    FROM (FROM loose WHERE old) o JOIN (FROM loose WHERE NOT old) n
    USING (file_name, line, {keys})"""


_FIRST_OF_NODE = (
    "QUALIFY row_number() OVER (PARTITION BY file_name, node ORDER BY line_id) = 1"
)

RECONCILE_VERDICTS = """
WITH expected AS (
    SELECT file_name, list(line ORDER BY line_id) AS lines FROM baseline_lines GROUP BY file_name),
actual AS (
    SELECT file_name, list(line ORDER BY line_id) AS lines FROM rerun_lines GROUP BY file_name),
missing AS (
    SELECT file_name, count(*) AS n
    FROM baseline_lines ANTI JOIN rerun_lines USING (file_name, line) GROUP BY file_name),
unexpected AS (
    SELECT file_name, count(*) AS n
    FROM rerun_lines ANTI JOIN baseline_lines USING (file_name, line) GROUP BY file_name)
SELECT file_name, coalesce(len(expected.lines), 0) AS n_expected,
       coalesce(len(actual.lines), 0) AS n_actual, coalesce(missing.n, 0) AS n_missing,
       coalesce(unexpected.n, 0) AS n_unexpected, missing.n IS NULL AS passed,
       coalesce(expected.lines = actual.lines, false) AS identical
FROM expected FULL JOIN actual USING (file_name)
LEFT JOIN missing USING (file_name) LEFT JOIN unexpected USING (file_name)"""

RECONCILE_LINE_BLOCKS = f"""
WITH lines AS (
    SELECT file_name, old, line,
           row_number() OVER (PARTITION BY file_name, old ORDER BY line_id) AS pos,
           count_if(old) OVER copies = 1 AND count(*) OVER copies = 2 AS is_anchor
    FROM (SELECT *, true AS old FROM baseline_lines UNION ALL SELECT *, false FROM rerun_lines)
    WINDOW copies AS (PARTITION BY file_name, line)),
placed AS MATERIALIZED (
    SELECT *,
           concat(pos - coalesce(max(if(is_anchor, pos, NULL)) OVER down, 0),
                  ':' || arg_max(line, if(is_anchor, pos, NULL)) OVER down) AS behind,
           concat(coalesce(min(if(is_anchor, pos, NULL)) OVER up, max(pos) OVER up + 1) - pos,
                  ':' || arg_min(line, if(is_anchor, pos, NULL)) OVER up) AS ahead
    FROM lines
    WINDOW down AS (PARTITION BY file_name, old ORDER BY pos),
           up AS (PARTITION BY file_name, old ORDER BY pos DESC)),
no_pairs AS (SELECT file_name, pos AS a, pos AS b FROM lines LIMIT 0),
downward AS MATERIALIZED ({_extend_pairs_sql("no_pairs", "behind")}),
upward AS MATERIALIZED ({_extend_pairs_sql("downward", "ahead")}),
pairs AS ({_extend_pairs_sql("upward", "nth")}),
aligned AS (
    SELECT file_name, a, b, coalesce(o.line, n.line) AS line, coalesce(a, b) AS pos,
           if(a IS NULL, 'unexpected', if(b IS NULL, 'missing', 'shared')) AS kind
    FROM (SELECT file_name, line, pos AS a FROM lines WHERE old) o
    LEFT JOIN pairs USING (file_name, a)
    FULL JOIN (SELECT file_name, line, pos AS b FROM lines WHERE NOT old) n USING (file_name, b)),
runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY file_name, kind, b - a ORDER BY pos) AS run
    FROM aligned)
SELECT file_name, kind, min(a) AS expected_start, min(b) AS actual_start, count(*) AS n_lines,
       kind = 'shared'
           AND min(b) < lag(min(b), 1, 0) OVER (PARTITION BY file_name, kind ORDER BY min(a))
           AS jumps_back,
       arg_min(line, pos) AS first_line
FROM runs GROUP BY file_name, kind, b - a, run"""

ROUTE_REPORT_DIFF = f"""
WITH o AS ({_parse_routes_sql("baseline_lines")} {_FIRST_OF_NODE}),
n AS ({_parse_routes_sql("rerun_lines")} {_FIRST_OF_NODE})
SELECT file_name, node,
       CASE WHEN o.cost IS NULL THEN 'added'
            WHEN n.cost IS NULL THEN 'removed'
            WHEN n.path = '' AND o.path <> '' THEN 'lost'
            WHEN o.path = '' AND n.path <> '' THEN 'gained'
            WHEN o.cost <> n.cost THEN 'cost'
            WHEN o.path <> n.path THEN 'route' END AS difference,
       o.cost AS old_cost, n.cost AS new_cost
FROM o FULL JOIN n USING (file_name, node) WHERE difference IS NOT NULL"""

ROUTE_REPORT_VALIDATION = f"""
WITH routes AS ({_parse_routes_sql("rerun_lines")})
SELECT line_id, 'malformed' AS problem, file_name FROM rerun_lines ANTI JOIN routes USING (line_id)
UNION ALL
SELECT line_id, 'bad_path', file_name FROM routes
WHERE if(path = '', cost <> -1, NOT ends_with(path, '-' || node))
UNION ALL
SELECT line_id, 'repeated_node', file_name FROM routes
QUALIFY row_number() OVER (PARTITION BY file_name, node ORDER BY line_id) > 1
UNION ALL
SELECT line_id, 'out_of_order', file_name FROM routes
WINDOW lines AS (PARTITION BY file_name ORDER BY line_id)
QUALIFY path <> '' AND (lag(path) OVER lines = '' OR lag(cost) OVER lines > cost)"""
