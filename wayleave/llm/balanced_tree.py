"""An AVL tree of distinct keys, supporting the two operations needed for best-fit bin packing."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """An AVL tree with O(log n) `add` and `pop_ceiling`."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key) -> None:
        self._root = _add(self._root, key)

    def pop_ceiling(self, lower_bound):
        """Remove and return the smallest key >= `lower_bound`, or None if there is none."""
        key, self._root = _pop_ceiling(self._root, lower_bound)
        return key


def _add(node: _Node | None, key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _pop_ceiling(node: _Node | None, lower_bound) -> tuple[Any, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        key, right = _pop_ceiling(node.right, lower_bound)
        return key, _rebalance(node.left, node.key, right)
    key, left = _pop_ceiling(node.left, lower_bound)
    if key is not None:
        return key, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, with a single or double rotation if they differ by two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
