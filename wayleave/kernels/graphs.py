"""Graph algorithms that run on a single task's partition of a graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayleave.kernels.arrays import component_roots, expand_counts, stable_argsort


def link_to_component_min(edges: pa.Table) -> pa.RecordBatch:
    """Replace the `node`-`peer` edges with one edge from each node to the smallest node in its connected component."""
    nodes, node, peer = _index_nodes(edges)
    root = component_roots(len(nodes), node, peer)
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays(
        [nodes.take(non_roots), nodes.take(root[non_roots])], ["node", "peer"]
    )


def relax_labels(edges: pa.Table, labels: pa.Table) -> pa.Table:
    """Propagate labels (node, distance, source) along edges (node, peer, length); return the improved labels."""
    nodes, node, peer = _index_nodes(edges)
    sources = pc.unique(labels["source"]).sort()
    tail = np.concatenate([node, peer])
    head = np.concatenate([peer, node])
    order = stable_argsort(tail)
    degree = np.bincount(tail)
    first_arc = np.cumsum(degree) - degree

    # Encode each label as a single integer that sorts by distance, then source.
    weight = np.tile(edges["length"].to_numpy().astype(np.int64), 2) * len(sources)
    initial = np.full(len(nodes), np.iinfo(np.int64).max)
    frontier = pc.index_in(labels["node"], nodes).to_numpy()
    initial[frontier] = (
        labels["distance"].to_numpy() * len(sources)
        + pc.index_in(labels["source"], sources).to_numpy()
    )
    best = initial.copy()
    while len(frontier):
        item, offset = expand_counts(degree[frontier])
        arc = order[first_arc[frontier[item]] + offset]
        candidate = best[tail[arc]] + weight[arc]
        frontier = np.unique(head[arc[candidate < best[head[arc]]]])
        np.minimum.at(best, head[arc], candidate)
    improved = np.flatnonzero(best < initial)
    distance, source = np.divmod(best[improved], len(sources))
    return pa.table(
        {
            "node": nodes.take(improved),
            "distance": distance,
            "source": sources.take(source),
        }
    )


class BlockSearch:
    """Multi-source least-cost path search over one block of a cost grid, from its entry cells (`gates`).

    The block and a one-cell halo are stored as flat arrays. Each iteration relaxes the cheaper half
    of the frontier at once, so few cells are revisited. Ties in cost are broken by fewest steps.
    """

    def __init__(
        self, block: dict, cost_x: np.ndarray, cost_y: np.ndarray, cost: np.ndarray
    ):
        self._block = block
        self._height = block["y1"] - block["y0"] + 3
        self._inside = np.pad(
            np.ones((block["x1"] - block["x0"] + 1, self._height - 2), bool), 1
        ).ravel()
        in_block = (
            (cost_x >= block["x0"])
            & (cost_x <= block["x1"])
            & (cost_y >= block["y0"])
            & (cost_y <= block["y1"])
        )
        self._cost = np.full(len(self._inside), block["default_cost"], np.float64)
        self._cost[self._cell(cost_x[in_block], cost_y[in_block])] = cost[in_block]
        # Best path to each cell: cumulative cost on arrival, step count, predecessor and entry cell.
        self._spent = np.full(len(self._inside), np.inf)
        self._steps, self._before, self._entry = np.zeros(
            (3, len(self._inside)), np.int64
        )
        entries = {
            name: np.array([entry[name] for entry in block["gates"]])
            for name in block["gates"][0]
        }
        frontier = self._cell(entries["x"], entries["y"])
        self._spent[frontier], self._steps[frontier], self._entry[frontier] = (
            entries["spent"],
            entries["steps"],
            frontier,
        )
        self._before[frontier] = self._cell(entries["from_x"], entries["from_y"])
        while len(frontier):
            is_low_cost = self._spent[frontier] <= np.median(self._spent[frontier])
            improved = (
                self._relax(frontier[is_low_cost], offset)
                for offset in (-self._height, -1, 1, self._height)
            )
            frontier = np.unique(np.concatenate([frontier[~is_low_cost], *improved]))

    def offers(self) -> list[dict]:
        """Return the least-cost path labels of the reached halo cells, each with the path's entry cell."""
        halo = np.flatnonzero(~self._inside & np.isfinite(self._spent))
        columns = (
            *self._place(halo),
            self._spent[halo],
            self._steps[halo],
            *self._place(self._before[halo]),
        )
        names = ["x", "y", "spent", "steps", "from_x", "from_y", "entry_x", "entry_y"]
        return pa.table([*columns, *self._place(self._entry[halo])], names).to_pylist()

    def leg(self) -> list[dict]:
        """Return the path from an entry cell to the block's target, the step count at entry, and the total cost."""
        path = [self._cell(self._block["target_x"], self._block["target_y"])]
        while self._steps[path[-1]] and self._inside[self._before[path[-1]]]:
            path.append(self._before[path[-1]])
        cells = pa.table(
            list(self._place(np.array(path[::-1]))), ["cell_x", "cell_y"]
        ).to_pylist()
        total_cost = self._spent[path[0]] + self._cost[path[0]]
        return [
            {
                "depth": self._block["depth"],
                "spent": total_cost,
                "steps": self._steps[path[-1]],
                "cells": cells,
            }
        ]

    def _relax(self, cells: np.ndarray, offset: int) -> np.ndarray:
        """Relax the cells' neighbours in one direction; return those inside the block whose path improved."""
        neighbours = cells + offset
        path_cost = self._spent[cells] + self._cost[cells]
        steps = self._steps[cells] + 1
        improved = (path_cost < self._spent[neighbours]) | (
            path_cost == self._spent[neighbours]
        ) & (steps < self._steps[neighbours])
        neighbours = neighbours[improved]
        self._spent[neighbours], self._steps[neighbours], self._before[neighbours] = (
            path_cost[improved],
            steps[improved],
            cells[improved],
        )
        self._entry[neighbours] = self._entry[cells[improved]]
        return neighbours[self._inside[neighbours]]

    def _cell(self, x, y):
        return (x - self._block["x0"] + 1) * self._height + y - self._block["y0"] + 1

    def _place(self, cell):
        return (
            cell // self._height + self._block["x0"] - 1,
            cell % self._height + self._block["y0"] - 1,
        )


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and both endpoints of each edge as indices into them."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["peer"].chunks)
    nodes = pc.unique(endpoints).sort()
    return nodes, *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
