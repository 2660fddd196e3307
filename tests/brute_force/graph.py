"""Reference implementations of standard graph algorithms."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from itertools import pairwise

from tests.support import assert_estimates_close, assert_rows_equal

SOURCE = "N0"


class Graph:
    """Directed graph that keeps the minimum-weight edge per vertex pair and ignores self-loops."""

    def __init__(self, edges):
        self.out = {node: {} for src, dst, _ in edges for node in (src, dst)}
        for src, dst, weight in edges:
            if src != dst:
                self.out[src][dst] = min(weight, self.out[src].get(dst, math.inf))
        self.edges = edges

    @classmethod
    def read(cls, db, condition="weight IS NOT NULL"):
        endpoint_filter = "src IS NOT NULL AND dst IS NOT NULL"
        return cls(
            db.sql(
                f"FROM graph_edges WHERE {endpoint_filter} AND {condition}"
            ).fetchall()
        )

    def reversed(self):
        return Graph([(dst, src, weight) for src, dst, weight in self.edges])

    def undirected(self):
        return Graph(self.edges + self.reversed().edges)

    def links(self):
        return [
            (src, dst, weight)
            for src, successors in self.out.items()
            for dst, weight in successors.items()
        ]

    def costs(self, source, budget=math.inf):
        """Return shortest-path costs from ``source`` in ascending order (Dijkstra's algorithm)."""
        settled = {}
        queue = [(0, source)] if source in self.out else []
        while queue:
            cost, node = heapq.heappop(queue)
            if node not in settled and cost <= budget:
                settled[node] = cost
                for dst, weight in self.out[node].items():
                    heapq.heappush(queue, (cost + weight, dst))
        return settled

    def reach(self, source, hops=math.inf, among=None):
        visited = frontier = {source}
        while frontier and hops > 0:
            frontier = {dst for node in frontier for dst in self.out[node]} - visited
            frontier &= among or frontier
            visited, hops = visited | frontier, hops - 1
        return visited

    def strong_components(self):
        reversed_graph = self.reversed()
        unassigned = set(self.out)
        components = []
        while unassigned:
            node = min(unassigned)
            components.append(
                reversed_graph.reach(node, among=self.reach(node, among=unassigned))
            )
            unassigned -= components[-1]
        return components

    def readings(self, text, route):
        """Yield the simple paths that start with ``route`` and serialise to ``text``."""
        route_text = "-".join(route)
        if route_text == text:
            yield route
        elif text.startswith(route_text + "-"):
            for dst in self.out[route[-1]].keys() - set(route):
                yield from self.readings(text, [*route, dst])

    def has_route(self, text, src, dst, cost):
        return any(
            route[-1] == dst
            and cost == sum(self.out[a][b] for a, b in zip(route, route[1:]))
            for route in self.readings(text, [src])
        )


def modularity(links, community_by_node):
    """Compute modularity over undirected weighted edges. Each edge must be listed once."""
    total_weight = sum(weight for _, _, weight in links)
    internal_weight = sum(
        weight for a, b, weight in links if community_by_node[a] == community_by_node[b]
    )
    community_degrees = Counter()
    for a, b, weight in links:
        community_degrees[community_by_node[a]] += weight
        community_degrees[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )


def _read_source_nodes(db, graph):
    source_rows = db.sql("SELECT node FROM route_sources").fetchall()
    return {node for (node,) in source_rows if node in graph.out}


def _get_shortest_path_edges(graph, source):
    """Return the edges on shortest paths from ``source``, ordered by their start vertex's cost."""
    costs = graph.costs(source)
    return [
        (a, b)
        for a in costs
        for b in graph.out[a]
        if costs[a] + graph.out[a][b] == costs[b]
    ]


def _label_components(components):
    components_by_label = {min(component): component for component in components}
    return [
        (node, label, len(component))
        for label, component in components_by_label.items()
        for node in component
    ]


def check_requested_routes(rows, db):
    graph = Graph.read(db, "weight >= 0")
    requests = {
        request_id: fields
        for request_id, *fields in db.sql("FROM route_requests").fetchall()
    }
    assert sorted(row[0] for row in rows) == sorted(requests)
    for request_id, found, cost, path in rows:
        src, dst, budget = requests[request_id]
        min_cost = None if budget is None else graph.costs(src, budget).get(dst)
        if min_cost is None:
            assert (found, cost, path) == (False, -1, "")
        else:
            assert (
                found and cost == min_cost and graph.has_route(path, src, dst, min_cost)
            )


def check_approx_route_costs(rows, db):
    graph = Graph.read(db, "weight >= 0")
    reversed_graph = graph.reversed()
    landmark_costs = [
        (reversed_graph.costs(node), graph.costs(node))
        for node in _read_source_nodes(db, graph)
    ]
    expected = []
    for request_id, src, dst, _ in db.sql("FROM route_requests").fetchall():
        estimates = [
            inbound[src] + outbound[dst]
            for inbound, outbound in landmark_costs
            if src in inbound and dst in outbound
        ]
        is_same_node = src == dst and src in graph.out
        expected.append(
            (request_id, 0 if is_same_node else min(estimates, default=None))
        )
    assert_rows_equal(rows, expected)


def check_alternative_routes(rows, db, target="N20", k=5):
    graph = Graph.read(db, "weight >= 0")
    cost_to_target = graph.reversed().costs(target)
    costs = []
    queue = [(cost_to_target[SOURCE], 0, [SOURCE])] if SOURCE in cost_to_target else []
    while queue and len(costs) < k:
        _, cost, route = heapq.heappop(queue)
        if route[-1] == target:
            costs.append(cost)
            continue
        for dst, weight in graph.out[route[-1]].items():
            if dst in cost_to_target and dst not in route:
                heapq.heappush(
                    queue,
                    (cost + weight + cost_to_target[dst], cost + weight, [*route, dst]),
                )
    assert sorted(row[:2] for row in rows) == list(enumerate(costs, 1))
    assert len({path for _, _, path in rows}) == len(rows)
    assert all(graph.has_route(path, SOURCE, target, cost) for _, cost, path in rows)


def check_cheapest_route_counts(rows, db):
    graph = Graph.read(db, "weight > 0")
    counts_by_hops = defaultdict(Counter, {SOURCE: Counter({0: 1})})
    for a, b in _get_shortest_path_edges(graph, SOURCE):
        counts_by_hops[b].update({hops + 1: n for hops, n in counts_by_hops[a].items()})
    expected = [
        (
            node,
            cost,
            counts_by_hops[node].total(),
            min(counts_by_hops[node]),
            max(counts_by_hops[node]),
        )
        for node, cost in graph.costs(SOURCE).items()
        if node != SOURCE
    ]
    assert_rows_equal(rows, expected)


def check_route_vertex_load(rows, db):
    graph = Graph.read(db, "weight > 0")
    betweenness = dict.fromkeys(graph.out, 0.0)
    for source in _read_source_nodes(db, graph):
        path_edges = _get_shortest_path_edges(graph, source)
        path_counts = Counter({source: 1})
        dependencies = Counter()
        for a, b in path_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(path_edges):
            dependencies[a] += path_counts[a] / path_counts[b] * (1 + dependencies[b])
        for node in dependencies.keys() - {source}:
            betweenness[node] += dependencies[node]
    assert_rows_equal(rows, betweenness.items())


def check_route_chokepoints(rows, db):
    graph = Graph.read(db)

    def find_reachable(excluded_node=None):
        visited, stack = {SOURCE}, [SOURCE]
        while stack:
            new_nodes = (
                graph.out.get(stack.pop(), {}).keys() - visited - {excluded_node}
            )
            visited |= new_nodes
            stack += new_nodes
        return visited - {SOURCE}

    reachable = find_reachable()
    dominated_by = {
        candidate: reachable - find_reachable(candidate) - {candidate}
        for candidate in reachable
    }
    expected = []
    for node in reachable:
        dominators = [
            candidate for candidate in reachable if node in dominated_by[candidate]
        ]
        immediate_dominator = min(
            dominators, key=lambda candidate: len(dominated_by[candidate]), default=None
        )
        expected.append(
            (node, len(dominators), immediate_dominator, len(dominated_by[node]))
        )
    assert_rows_equal(rows, expected)


def check_connected_components(rows, db):
    assert_rows_equal(
        rows, _label_components(Graph.read(db).undirected().strong_components())
    )


def check_strong_components(rows, db):
    assert_rows_equal(rows, _label_components(Graph.read(db).strong_components()))


def check_negative_cycle_vertices(rows, db):
    graph = Graph.read(db)

    def has_negative_cycle(component):
        costs = dict.fromkeys(component, 0)
        internal_edges = [
            (a, b, weight)
            for a in component
            for b, weight in graph.out[a].items()
            if b in component
        ]
        for _ in component:
            previous_costs = dict(costs)
            for a, b, weight in internal_edges:
                costs[b] = min(costs[b], costs[a] + weight)
            if costs == previous_costs:
                return False
        return True

    negative_cycle_components = filter(has_negative_cycle, graph.strong_components())
    assert_rows_equal(
        rows, [row[:2] for row in _label_components(negative_cycle_components)]
    )


def check_vertex_pagerank(rows, db):
    adjacency = Graph.read(db).out
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        contributions = Counter()
        for node, successors in adjacency.items():
            contributions.update(
                {dst: scores[node] / len(successors) for dst in successors}
            )
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(adjacency)
            + 0.85 * contributions[node]
            for node in adjacency
        }
    assert_rows_equal(rows, scores.items())


def check_minimum_spanning_forest(rows, db):
    graph = Graph.read(db).undirected()
    trees = {node: {node} for node in graph.out}
    forest = []
    for weight, a, b in sorted(
        (weight, a, b) for a, b, weight in graph.links() if a < b
    ):
        if trees[a] is not trees[b]:
            forest.append((a, b, weight))
            smaller_tree, larger_tree = sorted((trees[a], trees[b]), key=len)
            larger_tree |= smaller_tree
            trees.update(dict.fromkeys(smaller_tree, larger_tree))
    assert_rows_equal(rows, forest)


def check_graph_communities(rows, db):
    graph = Graph.read(db).undirected()
    community_by_node = {node: label for node, label, _ in rows}
    communities = defaultdict(set)
    for node in graph.out:
        communities[community_by_node[node]].add(node)
    assert_rows_equal(rows, _label_components(communities.values()))
    component_by_node = {
        node: label for node, label, _ in _label_components(graph.strong_components())
    }
    assert all(
        component_by_node[node] == component_by_node[label]
        for node, label in community_by_node.items()
    )
    edges = [(a, b, 1) for a, b, _ in graph.links() if a < b]
    assert not edges or modularity(edges, community_by_node) >= 0.3


def check_approx_reach(rows, db):
    graph = Graph.read(db)
    estimates = {(node, hops): size for node, hops, size in rows}
    expected = {
        (node, n): len(graph.reach(node, n)) for node in graph.out for n in range(1, 5)
    }
    assert_estimates_close(estimates, expected, share=0.1)
    assert all(size >= estimates.get((node, hops - 1), 1) for node, hops, size in rows)


def check_network_bottleneck_job(rows, db):
    sources = {node for (node,) in db.sql("SELECT node FROM route_sources").fetchall()}
    check_minimum_cut(rows, Graph.read(db), sources, "N20")


def check_minimum_cut(rows, graph, sources, sink):
    """Check the rows against the source-side minimum cut, computed with augmenting paths."""
    sources = sources & graph.out.keys() - {sink}
    residual = {
        node: Counter(successors.keys()) for node, successors in graph.out.items()
    }
    while True:
        parents, queue = dict.fromkeys(sources), list(sources)
        for node in queue:
            for dst in (+residual[node]).keys() - parents.keys():
                parents[dst] = node
                queue.append(dst)
        if (node := sink) not in parents:
            break
        while node not in sources:
            residual[parents[node]][node] -= 1
            residual[node][node := parents[node]] += 1
    cut_edges = [
        (src, dst)
        for src, dst, _ in graph.links()
        if src in parents and dst not in parents
    ]
    assert_rows_equal([row[:2] for row in rows], cut_edges)
    used_edges = []
    for src, dst, text in rows:
        route = next(
            route for source in sources for route in graph.readings(text, [source])
        )
        assert route[-1] == sink and (src, dst) in pairwise(route)
        used_edges += pairwise(route)
    assert len(set(used_edges)) == len(used_edges)
