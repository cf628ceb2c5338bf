"""Signature trees for similarity joins and connected components over a bounded number of sets.

Each node stores the bitwise OR of the bitmaps in its subtree and the range of their set sizes.
This gives an upper bound on the overlap between any two sets from two subtrees, so a traversal of
node pairs can prune all of their candidate pairs at once. Bitmaps are Python integers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass


@dataclass(slots=True)
class _Node:
    """A signature tree node summarising the sets in its subtree.

    ``hidden`` is the maximum number of tokens that any one set loses to hash collisions.
    ``united`` is true once all sets in the subtree are known to be connected to set ``member``.
    """

    bitmap: int
    hidden: int
    smallest: int
    largest: int
    member: int
    count: int = 1
    children: tuple = ()
    united: bool = True


def find_set_components(
    bitmaps: Sequence[int], sizes: Sequence[int], percent: int, exact: bool
) -> list[int]:
    """Return, for each set, the lowest set index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``percent``. With ``exact``, every
    token shared by two sets has its own bit. Otherwise tokens are hashed to bits, and a pair is
    treated as similar unless its bitmaps rule that out.
    """
    parents = list(range(len(sizes)))

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def in_same_component(one: _Node, other: _Node) -> bool:
        return one.united and other.united and find(one.member) == find(other.member)

    def link_subtrees(one: _Node, other: _Node) -> None:
        if in_same_component(one, other) or not _may_link(one, other, percent):
            return
        if one.count < other.count:
            one, other = other, one
        for child in one.children:
            link_subtrees(child, other)
        if not one.children:
            min_root, max_root = sorted((find(one.member), find(other.member)))
            parents[max_root] = min_root

    def link_within_subtree(node: _Node) -> None:
        if node.children:
            for child in node.children:
                link_within_subtree(child)
            link_subtrees(*node.children)
            node.united = in_same_component(*node.children)

    leaves = [
        _Node(bitmap, 0 if exact else size - bitmap.bit_count(), size, size, member)
        for member, (bitmap, size) in enumerate(zip(bitmaps, sizes))
    ]
    link_within_subtree(_build_tree(leaves))
    return [find(member) for member in range(len(sizes))]


def iter_similar_pairs(
    bitmaps: Sequence[int],
    sizes: Sequence[int],
    percent: int,
    left: Sequence[int],
    right: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sets across ``left`` and ``right``. Requires exact bitmaps."""

    def build_index(members: Sequence[int]) -> _Node:
        return _build_tree(
            [_Node(bitmaps[i], 0, sizes[i], sizes[i], i) for i in members]
        )

    stack = (
        [(build_index(left), build_index(right))] if len(left) and len(right) else []
    )
    while stack:
        left_node, right_node = stack.pop()
        if not _may_link(left_node, right_node, percent):
            continue
        if left_node.count > right_node.count:
            stack += [(child, right_node) for child in left_node.children]
        elif right_node.children:
            stack += [(left_node, child) for child in right_node.children]
        else:
            yield left_node.member, right_node.member


def _build_tree(leaves: list[_Node]) -> _Node:
    """Recursively bisect the sets by Hamming distance to a pivot, grouping similar sets."""
    if len(leaves) == 1:
        return leaves[0]
    pivot = leaves[-1].bitmap
    leaves = sorted(
        leaves, key=lambda leaf: ((leaf.bitmap ^ pivot).bit_count(), leaf.smallest)
    )
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        bitmap=left.bitmap | right.bitmap,
        hidden=max(left.hidden, right.hidden),
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        member=left.member,
        count=len(leaves),
        children=(left, right),
        united=False,
    )


def _may_link(one: _Node, other: _Node, percent: int) -> bool:
    """Return whether the upper bound on the nodes' Jaccard similarity reaches ``percent``."""
    bitmap_bound = (one.bitmap & other.bitmap).bit_count() + min(
        one.hidden, other.hidden
    )
    max_overlap = min(bitmap_bound, one.largest, other.largest)
    min_union = (
        max(one.smallest, max_overlap) + max(other.smallest, max_overlap) - max_overlap
    )
    return 100 * max_overlap >= percent * min_union
