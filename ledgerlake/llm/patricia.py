"""A compressed radix trie of byte strings that can spill whole subtrees to a later pass."""

from collections.abc import Iterator
from typing import NamedTuple

# Approximate Python memory overhead of a node and its dictionary.
NODE_BYTES = 300


class Entry(NamedTuple):
    """A string with its smallest identifier (if any) and its occurrence count."""

    text: bytes
    smallest: int | None
    count: int


class _Node:
    """``children`` are keyed by the first byte of their label. None marks a spilled subtree."""

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node | None] = {}
        self.smallest: int | None = None
        self.count = 0

    def held_children(self) -> list["_Node"]:
        return [child for child in self.children.values() if child]

    def weight(self) -> int:
        n_bytes, stack = 0, [self]
        while stack:
            node = stack.pop()
            n_bytes += NODE_BYTES + len(node.label)
            stack += node.held_children()
        return n_bytes

    def entries(self, prefix: bytes) -> Iterator[Entry]:
        path = bytearray(prefix)
        stack = [(self, len(prefix))]
        while stack:
            node, depth = stack.pop()
            path[depth:] = node.label
            if node.count:
                yield Entry(bytes(path), node.smallest, node.count)
            stack += [(child, len(path)) for child in node.held_children()]


class PatriciaTrie:
    """A trie with one terminal node per distinct string. ``n_bytes`` estimates its memory usage."""

    def __init__(self):
        self._root = _Node(b"")
        self.n_bytes = 0

    def __iter__(self) -> Iterator[Entry]:
        return self._root.entries(b"")

    def insert(self, text: bytes, identifier: int | None, count: int) -> bool:
        """Add ``count`` occurrences of ``text``, or return False if its subtree was spilled."""
        node, depth = self._root, 0
        while depth < len(text):
            if text[depth] not in node.children:
                node.children[text[depth]] = _Node(text[depth:])
                self.n_bytes += NODE_BYTES + len(text) - depth
            child = node.children[text[depth]]
            if child is None:
                return False
            if not text.startswith(child.label, depth):
                child = node.children[text[depth]] = self._fork(child, text, depth)
            node, depth = child, depth + len(child.label)
        if identifier is not None and (
            node.smallest is None or identifier < node.smallest
        ):
            node.smallest = identifier
        node.count += count
        return True

    def spill(self) -> Iterator[Entry]:
        """Evict the largest subtree at the first branch point and return its entries.

        Later inserts into that subtree are rejected. At least one string is always retained, so
        repeated passes over the spilled entries terminate.
        """
        node, path = self._root, b""
        while len(children := node.held_children()) == 1 and not node.count:
            node = children[0]
            path += node.label
        if not children:
            return iter(())
        largest = max(children, key=_Node.weight)
        node.children[largest.label[0]] = None
        self.n_bytes -= largest.weight()
        return largest.entries(path)

    def _fork(self, node: _Node, text: bytes, depth: int) -> _Node:
        """Split the node where ``text`` diverges from its label and return the new parent."""
        prefix_len, upper_bound = 1, len(node.label)
        while upper_bound - prefix_len > 1:
            middle = (prefix_len + upper_bound) // 2
            if text.startswith(node.label[:middle], depth):
                prefix_len = middle
            else:
                upper_bound = middle
        parent = _Node(node.label[:prefix_len])
        node.label = node.label[prefix_len:]
        parent.children[node.label[0]] = node
        self.n_bytes += NODE_BYTES
        return parent
