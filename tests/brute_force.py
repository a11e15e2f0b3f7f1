"""Single-machine reference implementations of graph algorithms, used to verify the Spark jobs."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

Neighbours = Mapping[Hashable, set]


def build_adjacency(edges: Iterable[tuple]) -> Neighbours:
    """Build undirected adjacency sets from ``edges``, ignoring self-loops."""
    graph = defaultdict(set)
    for a, b in edges:
        if a != b:
            graph[a].add(b)
            graph[b].add(a)
    return dict(graph)


def distances(graph: Neighbours, source, limit: float = float("inf")) -> dict:
    """Return the BFS distance from ``source`` to each vertex within ``limit`` hops, nearest first."""
    dist, frontier, depth = {source: 0}, {source}, 0
    while frontier and depth < limit:
        depth += 1
        frontier = (
            set().union(*(graph.get(vertex, ()) for vertex in frontier)) - dist.keys()
        )
        dist |= dict.fromkeys(frontier, depth)
    return dist


def components(graph: Neighbours, vertices: Iterable) -> dict:
    """Map each vertex to the (smallest vertex, size) of its connected component."""
    component_by_vertex = {}
    for vertex in sorted(vertices):
        if vertex not in component_by_vertex:
            members = distances(graph, vertex)
            component_by_vertex |= dict.fromkeys(members, (vertex, len(members)))
    return component_by_vertex


def strong_components(edges: Iterable[tuple], vertices: Iterable) -> dict:
    """Map each vertex to the (smallest vertex, size) of its strongly connected component."""
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    component_by_vertex = {}
    for src, dst in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)
    for vertex in sorted(vertices):
        if vertex not in component_by_vertex:
            members = (
                distances(successors, vertex).keys()
                & distances(predecessors, vertex).keys()
            )
            component_by_vertex |= dict.fromkeys(members, (vertex, len(members)))
    return component_by_vertex


def triangles(graph: Neighbours) -> dict:
    return {
        vertex: sum(b in graph[a] for a, b in combinations(neighbours, 2))
        for vertex, neighbours in graph.items()
    }


def core_numbers(graph: Neighbours) -> dict:
    """Compute k-core numbers by repeatedly removing the lowest-degree vertices."""
    degrees, cores, k = (
        {vertex: len(neighbours) for vertex, neighbours in graph.items()},
        {},
        0,
    )
    while degrees:
        k = max(k, min(degrees.values()))
        for vertex in [vertex for vertex, degree in degrees.items() if degree <= k]:
            cores[vertex] = k
            del degrees[vertex]
            for neighbour in filter(degrees.__contains__, graph[vertex]):
                degrees[neighbour] -= 1
    return cores


def betweenness(graph: Neighbours) -> dict:
    """Compute normalized betweenness centrality with Brandes' algorithm."""
    totals = dict.fromkeys(graph, 0.0)
    for source in graph:
        dist = distances(graph, source)
        predecessors = {
            vertex: [
                neighbour
                for neighbour in graph[vertex]
                if dist[neighbour] < dist[vertex]
            ]
            for vertex in dist
        }
        path_counts, dependency = {}, Counter()
        for vertex in dist:
            path_counts[vertex] = (
                sum(path_counts[pred] for pred in predecessors[vertex]) or 1
            )
        for vertex in list(dist)[:0:-1]:
            totals[vertex] += dependency[vertex]
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[vertex] * (1 + dependency[vertex])
                )
    n_ordered_pairs = max((len(graph) - 1) * (len(graph) - 2), 1)
    return {vertex: total / n_ordered_pairs for vertex, total in totals.items()}


def pagerank(vertices: Iterable, edges: list[tuple], iterations: int) -> dict:
    """Run synchronous PageRank with initial ranks of 1. Edges are directed and may contain duplicates."""
    out_degrees, ranks = Counter(src for src, _ in edges), dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degrees[src]
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in ranks}
    return ranks


def labels(edges: list[tuple], iterations: int) -> dict:
    """Run synchronous label propagation on undirected ``edges``, breaking ties by smallest label."""
    label_by_vertex = {vertex: vertex for edge in edges for vertex in edge}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for a, b in edges:
            votes[a][label_by_vertex[b]] += 1
            votes[b][label_by_vertex[a]] += 1
        label_by_vertex = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    return label_by_vertex


def modularity(weights: Mapping[tuple, int], community: Mapping) -> float:
    """Compute weighted modularity. ``weights`` must list each undirected edge once."""
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for vertex in edge:
            volumes[community[vertex]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
