"""Deep-shallow suffix sorting (Manzini and Ferragina) for a single block of suffixes.

Multikey quicksort orders the suffixes by their leading bytes. It is slow on long common prefixes,
so groups still tied at the shallow depth are sorted with a blind trie instead. The trie stores only
the depths at which suffixes diverge, and compares each suffix with just one other.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


class _TrieNode(NamedTuple):
    """An internal trie node whose children are keyed by their byte at ``depth``.

    Leaves are lists of the indices of identical suffixes.
    """

    depth: int
    children: dict


def build_suffix_array(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix indices in sorted order and the longest common prefix (LCP) array.

    Each LCP entry is the number of leading bytes a suffix shares with its predecessor.
    """
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW_DEPTH:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = [
        _common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]
    return np.array(order, np.int64), lcp


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    trie = {b"": group[:1]}
    for index in group[1:]:
        _insert_suffix(trie, suffixes, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            order += node
    return order


def _insert_suffix(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix by blind search to a leaf, branching at the first byte where they differ."""
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _TrieNode):
        depth, children = node
        node = children.get(suffix[depth : depth + 1]) or next(iter(children.values()))
    leaf_suffix = suffixes[node[0]]
    if leaf_suffix == suffix:
        node.append(index)
        return

    lcp = _common_prefix_length(suffix, leaf_suffix)
    children, byte = trie, b""
    while isinstance(node := children[byte], _TrieNode) and node.depth < lcp:
        children = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > lcp:
        node = children[byte] = _TrieNode(lcp, {leaf_suffix[lcp : lcp + 1]: node})
    node.children[suffix[lcp : lcp + 1]] = [index]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8
