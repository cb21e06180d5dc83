"""Wrapper induction: infer the template tree of slots shared by a site's pages, and the text seen in each slot.

Pages are aligned to the template by simple tree matching, and unmatched nodes become new slots. See Yang, "Identifying
syntactic differences between two programs" (1991), and Zhai and Liu, "Web data extraction based on partial tree
alignment" (WWW 2005).
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from rowsieve.llm.html_tree import Node

# Generic container tags. Two siblings with the same shape are more likely separate layout regions than list items.
BOXES = frozenset({"div", "section", "td"})
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}$")


@dataclass(eq=False)
class Slot:
    """A template node. ``pages`` counts the pages that contain it, and ``texts`` counts the pages per distinct text.

    ``blocks`` counts all its text blocks, and ``repeated_blocks`` those that also appear in this slot on another page.
    """

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    blocks: int = 0
    repeated_blocks: int = 0

    def add(self, text: str) -> None:
        """Record that one more page has ``text`` in this slot."""
        self.texts[text] += 1
        self.blocks += 1
        self.repeated_blocks += {1: 0, 2: 2}.get(self.texts[text], 1)


@dataclass(eq=False)
class _Shape:
    """A subtree's structure, without text and with repeated children collapsed. Shapes are interned."""

    label: str
    children: tuple["_Shape", ...]


class _Chain(NamedTuple):
    """A linked list of matched child pairs, last to first. Indices are negated so that ties go to the earliest."""

    nodes: int = 0
    negated_slot: int = 0
    negated_place: int = 0
    before: "_Chain | None" = None


class Wrapper:
    """The template inferred from the given pages.

    Pages with the same ``dedup_key`` are counted once, so duplicates don't make their content look like boilerplate.
    """

    def __init__(self, pages: Sequence[Node], dedup_key: Callable[[Node], str]) -> None:
        self.slot_of: dict[Node, Slot] = {}
        self._shapes: dict[tuple, _Shape] = {}
        self._folded: dict[Node, tuple[_Shape, list[list[Node]]]] = {}
        self._alignments: dict[tuple[Slot, _Shape], list[Slot]] = {}

        root, seen_keys = Slot("body"), set()
        for page in pages:
            self._fold(page)
            self._place(page, root)
            nodes = list(page.walk())
            if (page_key := dedup_key(page)) and page_key not in seen_keys:
                seen_keys.add(page_key)
                for slot in {self.slot_of[node] for node in nodes}:
                    slot.pages += 1
                for slot, text in {
                    (self.slot_of[node], node.text) for node in nodes if node.text
                }:
                    slot.add(text)
        self.witnesses = len(seen_keys)

    def repeats(self, block: Node) -> int:
        """Return the number of pages that have this block's text in the same slot."""
        return max(1, self.slot_of[block].texts[block.text])

    def _fold(self, node: Node) -> _Shape:
        shapes = [self._fold(child) for child in node.children]
        counts = Counter(shapes) if len(shapes) > 2 else {}
        groups: dict[tuple[_Shape, int], list[Node]] = {}
        for index, (child, shape) in enumerate(zip(node.children, shapes)):
            is_standalone = shape.label in BOXES and counts.get(shape, 0) <= 2
            groups.setdefault((shape, index if is_standalone else -1), []).append(child)
        key = get_node_label(node), tuple(shape for shape, _ in groups)
        shape = self._shapes.get(key) or self._shapes.setdefault(key, _Shape(*key))
        self._folded[node] = shape, list(groups.values())
        return shape

    def _place(self, node: Node, slot: Slot) -> None:
        self.slot_of[node] = slot
        shape, groups = self._folded[node]
        if (slot, shape) not in self._alignments:
            self._alignments[slot, shape] = _align_children(slot, shape)
        for group, child_slot in zip(groups, self._alignments[slot, shape]):
            for child in group:
                self._place(child, child_slot)


def get_node_label(node: Node) -> str:
    """Return a node's tag and first class or id, stripping page-specific numeric suffixes as in ``post-1234``."""
    names = (node.attributes.get("class") or node.attributes.get("id") or "").split()
    return f"{node.tag}.{_SERIAL_NUMBER.sub('', names[0])}" if names else node.tag


def _align_children(slot: Slot, shape: _Shape) -> list[Slot]:
    """Return a child slot for each child of the shape, inserting new slots for unmatched children."""
    _, matched = _match_trees(slot, shape)
    inserted_after = defaultdict(list)
    last_match = None
    for index, child in enumerate(shape.children):
        if index in matched:
            last_match = matched[index]
        else:
            matched[index] = Slot(child.label)
            inserted_after[last_match].append(matched[index])
    slot.children = inserted_after[None] + [
        item for old in slot.children for item in (old, *inserted_after[old])
    ]
    return [matched[index] for index in range(len(shape.children))]


def _match_trees(slot: Slot, shape: _Shape) -> tuple[int, dict[int, Slot]]:
    """Run simple tree matching. Return the size of the maximum ordered, top-down matching and the matched children.

    Only children with equal labels can match, so only those cells of the dynamic programming table are visited, and a
    Fenwick tree stores the best chain for each prefix. This avoids quadratic time and memory for thousands of siblings
    with unique ids.
    """
    indices_by_label = defaultdict(list)
    for index, child in enumerate(shape.children):
        indices_by_label[child.label].append(index)
    chains = [_Chain()] * (len(shape.children) + 1)

    def get_prefix_max(index: int) -> _Chain:
        return (
            max(chains[index], get_prefix_max(index & (index - 1)))
            if index
            else chains[0]
        )

    for slot_index, child in enumerate(slot.children):
        for index in reversed(indices_by_label[child.label]):
            prefix = get_prefix_max(index)
            tree_index = index + 1
            chain = _Chain(
                prefix.nodes + _match_trees(child, shape.children[index])[0],
                -slot_index,
                -index,
                prefix,
            )
            while tree_index < len(chains):
                chains[tree_index] = max(chains[tree_index], chain)
                tree_index += tree_index & -tree_index

    best = chain = get_prefix_max(len(shape.children))
    pairs = {}
    while chain.before:
        pairs[-chain.negated_place] = slot.children[-chain.negated_slot]
        chain = chain.before
    return 1 + best.nodes, pairs
