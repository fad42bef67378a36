"""Build paths from weighted grid cells. These are the small sequential steps of route inference."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain, product

import numpy as np

# Maps a point's index to the indices of its neighbours and their distances.
NeighbourSearch = Callable[[int], tuple[np.ndarray, np.ndarray]]


def _build_neighbour_search(points: np.ndarray, radius: float) -> NeighbourSearch:
    """Build a search for the points within ``radius``, using a grid index to scan only adjacent cubes."""
    cubes = list(map(tuple, np.floor(points / radius).astype(int).tolist()))
    grid, candidates = defaultdict(list), {}
    for index, cube in enumerate(cubes):
        grid[cube].append(index)

    def find_neighbours(index: int) -> tuple[np.ndarray, np.ndarray]:
        cube = cubes[index]
        if cube not in candidates:
            adjacent = product(*((coord - 1, coord, coord + 1) for coord in cube))
            candidates[cube] = np.fromiter(
                chain.from_iterable(grid.get(other, ()) for other in adjacent), int
            )
        distances = np.linalg.norm(points[candidates[cube]] - points[index], axis=1)
        return candidates[cube][distances <= radius], distances[distances <= radius]

    return find_neighbours


def cluster_waypoints(
    points: np.ndarray, weights: np.ndarray, radius: float
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Cluster points greedily, yielding each cluster's seed, centroid and total weight within ``radius``.

    Seeding in descending order of weight places a waypoint directly on every stop.
    """
    unassigned = np.ones(len(points), dtype=bool)
    find_neighbours = _build_neighbour_search(points, radius)
    for seed in np.argsort(-weights, kind="stable").tolist():
        if unassigned[seed]:
            neighbours, _ = find_neighbours(seed)
            members = neighbours[unassigned[neighbours]]
            unassigned[neighbours] = False
            yield seed, weights[members] @ points[members] / weights[
                members
            ].sum(), weights[neighbours].sum()


def _spanning_tree(
    find_neighbours: NeighbourSearch, weights: np.ndarray, root: int
) -> tuple[dict[int, int], dict[int, float]]:
    """Run Prim's algorithm from ``root`` and return each reachable point's parent and path length from the root.

    Edges to high-weight points cost less, so the tree passes through a stop on a sharp corner instead of bypassing it.
    """
    parent = {}
    depth = {}
    heap = [(0.0, root, root, 0.0)]
    while heap:
        _, point, source, edge_length = heappop(heap)
        if point not in parent:
            parent[point], depth[point] = source, depth.get(source, 0.0) + edge_length
            neighbours, distances = find_neighbours(point)
            costs = distances / np.sqrt(weights[neighbours] + weights[point])
            for cost, neighbour, length in zip(
                costs.tolist(), neighbours.tolist(), distances.tolist()
            ):
                if neighbour not in parent:
                    heappush(heap, (cost, neighbour, point, length))
    return parent, depth


def _tree_distance(
    parent: dict[int, int],
    depth: dict[int, float],
    first: int,
    second: int,
    limit: float,
) -> float:
    """Return the distance between two points along the tree, or a lower bound as soon as it reaches ``limit``."""
    total = depth[first] + depth[second]
    while first != second and total - depth[first] - depth[second] < limit:
        first, second = (
            (parent[first], second)
            if depth[first] > depth[second]
            else (parent[second], first)
        )
    return total - depth[first] - depth[second]


def _trace_component(
    find_neighbours: NeighbourSearch,
    weights: np.ndarray,
    parent: dict[int, int],
    depth: dict[int, float],
    min_length: float,
) -> Iterator[list[int]]:
    root = min(depth, key=depth.get)
    visited, paths = {root}, []
    for endpoint in sorted(depth, key=depth.get, reverse=True):
        path = [endpoint]
        while path[-1] not in visited:
            visited.add(path[-1])
            path.append(parent[path[-1]])
        if depth[endpoint] - depth[path[-1]] >= min_length:
            paths.append(path[::-1])

    # A spanning tree omits one edge per cycle. Detect it as an endpoint close to a point that is far along the tree.
    traced = set(chain.from_iterable(paths))
    closed = set()

    def find_loop_closure(end: int, max_gap: float) -> list[int]:
        neighbours, distances = find_neighbours(end)
        for gap, neighbour in sorted(zip(distances.tolist(), neighbours.tolist())):
            min_tree_distance = max(2 * min_length, 10 * gap)
            if end not in closed and gap <= max_gap and neighbour in traced:
                if (
                    _tree_distance(parent, depth, end, neighbour, min_tree_distance)
                    >= min_tree_distance
                ):
                    closed.update(neighbours.tolist())
                    return [neighbour]
        return []

    for path in paths:
        max_gap = 2 * np.diff([depth[point] for point in path]).max()
        path = path + find_loop_closure(path[-1], max_gap)
        if path[-1] in path[:-1] and path[0] == root and depth[path[-1]] < min_length:
            cycle = path[path.index(path[-1]) : -1]
            start = int(np.argmax(weights[cycle]))
            yield cycle[start:] + cycle[: start + 1]
        else:
            yield (find_loop_closure(root, max_gap) if path[0] == root else []) + path


def trace_paths(
    points: np.ndarray, weights: np.ndarray, max_link: float, min_length: float
) -> Iterator[list[int]]:
    """Yield each connected component's longest path, then its side branches of at least ``min_length``.

    A branch starts on the path it leaves and ends on any path it rejoins. Shorter branches are dropped as GPS jitter.
    A circular path starts and ends at its highest-weight point. Runtime is roughly linear in the number of points.
    """
    find_neighbours = _build_neighbour_search(points, max_link)
    unvisited = np.ones(len(points), dtype=bool)
    for start in range(len(points)):
        if unvisited[start]:
            _, depth = _spanning_tree(find_neighbours, weights, start)
            unvisited[list(depth)] = False
            tree = _spanning_tree(find_neighbours, weights, max(depth, key=depth.get))
            yield from _trace_component(find_neighbours, weights, *tree, min_length)
