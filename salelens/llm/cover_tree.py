"""Exact top-k inner products with two cover trees, one over queries and one over vectors.

A tree node holds a centre and the radius that covers its rows.  For a query
node and a vector node these bound every inner product between them.  A pair
of nodes is skipped when the bound is below the worst k-th score among the
queries of its group, so whole groups of queries pass over whole groups of
vectors at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LOWEST = np.iinfo(np.int64).min


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, rows: np.ndarray | None = None, leaf: int = 128, width: int = 32, shrink: float = 0.7) -> Node:
    """Cover ``rows`` of ``points`` by balls of a smaller radius, and each of those in turn.

    At most ``width`` balls are opened in a node.  Balls with few rows and the
    rows outside all balls form one leaf with the node's own ball, which is
    what remains useful where all distances are alike.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows].mean(axis=0)
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max(initial=0)), float(np.linalg.norm(centre)))
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, loose = rows, []
    for _ in range(width):
        if not len(left):
            break
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= shrink * node.radius
        if near.all() and len(left) == len(rows):
            break
        (node.children if near.sum() > leaf // 4 else loose).append(left[near])
        left = left[~near]
    node.children = [build(points, x, leaf, width, shrink) for x in node.children]
    if node.children and (len(left) or loose):
        rest = np.concatenate([left, *loose])
        node.children.append(Node(rest, centre, float(np.linalg.norm(points[rest] - centre, axis=1).max()), node.length))
    return node


class TopK:
    """The k best vectors of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.vector_ids, self.k = queries, query_ids, vectors, vector_ids, k
        self.scores = np.full((len(queries), k), LOWEST)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self) -> TopK:
        if len(self.queries) and len(self.vectors):
            self._visit(build(self.queries, leaf=32), build(self.vectors))
        return self

    @staticmethod
    def _bound(q: Node, v: Node) -> float:
        """No inner product between the two nodes is larger; one unit covers rounding."""
        return float(q.centre @ v.centre) + q.length * v.radius + v.length * q.radius + q.radius * v.radius + 1

    def _visit(self, q: Node, v: Node) -> None:
        if self._bound(q, v) < self.scores[q.rows, -1].min():
            return
        if v.children and (v.radius >= q.radius or not q.children):
            for child in sorted(v.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        elif q.children:
            for child in q.children:
                self._visit(child, v)
        else:
            self._compare(q.rows, v.rows)

    def _compare(self, q: np.ndarray, v: np.ndarray) -> None:
        scores = (self.queries[q] @ self.vectors[v].T).astype(np.int64)
        scores[self.query_ids[q][:, None] == self.vector_ids[v]] = LOWEST
        better = (scores >= self.scores[q, -1:]) & (scores > LOWEST)
        for i in np.flatnonzero(better.any(axis=1)):
            all_scores = np.concatenate([self.scores[q[i]], scores[i, better[i]]])
            all_ids = np.concatenate([self.ids[q[i]], self.vector_ids[v[better[i]]]])
            best = np.lexsort((all_ids, -all_scores.astype(np.float64)))[: self.k]
            self.scores[q[i]], self.ids[q[i]] = all_scores[best], all_ids[best]
