"""Checks on ``node,cost,path`` route reports, given as ``(line_id, file_name, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.ordering import with_previous
from tallyway.operators.skew import lookup
from tallyway.sources import records


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the first applicable difference type and both costs for each changed file and vertex.

    Malformed lines are ignored. If a vertex is listed more than once, its first line is used.
    """
    combined = old.selectExpr("*", "true as is_old").unionByName(
        new.selectExpr("*", "false as is_old")
    )
    entry = F.struct("line_id", "cost", "path")
    paired = (
        records.get_accepted_rows(records.parse_route_lines(combined))
        .groupBy("file_name", "node")
        .agg(
            F.min(F.when(F.col("is_old"), entry)).alias("old"),
            F.min(F.when(~F.col("is_old"), entry)).alias("new"),
        )
    )
    difference = """case
        when old is null then 'added'
        when new is null then 'removed'
        when new.path = '' and old.path != '' then 'lost'
        when old.path = '' and new.path != '' then 'gained'
        when old.cost != new.cost then 'cost'
        when old.path != new.path then 'route'
    end as difference"""
    return paired.selectExpr(
        "file_name", "node", difference, "old.cost as old_cost", "new.cost as new_cost"
    ).filter("difference is not null")


def validate_reports(lines: DataFrame) -> DataFrame:
    """Return one row per line and problem: malformed, bad_path, repeated_node or out_of_order.

    A valid report lists reachable vertices by ascending cost, then unreachable ones with no path.
    """
    parsed = records.parse_route_lines(lines)
    is_reachable = F.col("path") != ""
    ends_at_node = F.col("path").endswith(
        F.concat(F.lit(records.ROUTE_SEPARATOR), "node")
    )
    is_valid_path = F.when(is_reachable, ends_at_node).otherwise(
        F.col("cost") == records.UNREACHABLE_COST
    )
    routes = records.get_accepted_rows(parsed).select(
        "line_id",
        "file_name",
        "node",
        "cost",
        is_reachable.alias("reached"),
        is_valid_path.alias("sound"),
    )
    duplicate_nodes = (
        routes.groupBy("file_name", "node")
        .agg(F.min("line_id").alias("first_line"), F.count("*").alias("n_lines"))
        .filter("n_lines > 1")
    )
    lagged = with_previous(
        routes, ["file_name"], "line_id", F.struct("reached", "cost")
    )
    problems = """array_compact(array(
        if(not sound, 'bad_path', null),
        if(line_id > first_line, 'repeated_node', null),
        if(reached and (not previous.reached or previous.cost > cost), 'out_of_order', null)
    ))"""
    violations = lookup(
        lagged, duplicate_nodes, ["file_name", "node"], "left", census=routes
    ).selectExpr("line_id", f"explode({problems}) as problem", "file_name")
    malformed = records.get_rejected_rows(parsed).withColumn(
        "problem", F.lit("malformed")
    )
    return violations.unionByName(malformed.select(*violations.columns))
