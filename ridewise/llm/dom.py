"""A small HTML tree: what page extraction needs of a document's structure."""

from __future__ import annotations

import bisect
import html
import re
from dataclasses import dataclass, field

import xxhash

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)"""
                  r"""((?>[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset(["script", "style", "textarea", "title"])
_INLINE = frozenset(("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                     "small span strong sub sup time tt u var wbr img").split())
#: An opening tag of the key closes an open tag of the value.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Node:
    tag: str
    names: str
    parent: int
    children: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """All elements in page order, and the text runs with their elements.

    A run with element -1 marks the edge of a block.  Unclosed tags end with their
    parent, stray end tags are ignored.
    """
    nodes, runs, here, at = [Node("", "", -1)], [], 0, 0

    def add_text(text: str) -> None:
        if text:
            runs.append((here, text))
            nodes[here].text.append(text)

    while found := _TAG.search(page, at):
        add_text(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        inline = tag in _INLINE
        if not inline:
            runs.append((-1, ""))
        if found[1]:
            up = here
            while up > 0 and nodes[up].tag != tag:
                up = nodes[up].parent
            here = nodes[up].parent if up > 0 else here
            continue
        closes = _CLOSES.get(tag, () if inline or tag in _VOID else ("p",))
        up = here
        while up > 0 and nodes[up].tag not in closes and nodes[up].tag in _INLINE:
            up = nodes[up].parent
        if up > 0 and nodes[up].tag in closes:
            here = nodes[up].parent
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
        nodes.append(Node(tag, names.lower(), here))
        nodes[here].children.append(len(nodes) - 1)
        if tag in _RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            here = len(nodes) - 1
    add_text(page[at:])
    return nodes, runs


def blocks(runs: list[tuple[int, str]], wanted: list[bool]) -> str:
    """Text of the wanted elements: one line per block, white space as single spaces."""
    lines, block = [], []
    for node, text in [*runs, (-1, "")]:
        if node < 0:
            if line := " ".join(html.unescape("".join(block)).split()):
                lines.append(line)
            block = []
        elif wanted[node]:
            block.append(text)
    return "\n".join(lines)


def outline(nodes: list[Node]) -> tuple[list[tuple[int, str, int]], list[int]]:
    """The tree with like siblings folded into one, and each element's place in it.

    An outline node is (parent, name, hash of its texts), parents first.  No two children
    of a node have the same name.  Inline elements belong to the block around them.
    """
    folded: list[tuple] = [(-1, "", xxhash.xxh64())]
    place, named = [0] * len(nodes), {}
    for i, node in enumerate(nodes):
        if i:
            parent = place[node.parent]
            if node.tag in _INLINE:
                place[i] = parent
            else:
                name = f"{node.tag} {node.names}".strip()
                place[i] = named.setdefault((parent, name), len(folded))
                if place[i] == len(folded):
                    folded.append((parent, name, xxhash.xxh64()))
        for text in node.text:
            folded[place[i]][2].update(text.encode("utf-8", "surrogatepass"))
    return [(parent, name, text.intdigest() - 2**63) for parent, name, text in folded], place


def _heaviest_in_order(pairs: list[tuple[int, int, int]]) -> list[int]:
    """Of (left, right, weight) with rising left places, the heaviest choice with rising right ones.

    ``ends`` holds right places with the best weight of a choice that ends there or before,
    both rising, so each pair is placed by bisection.
    """
    ends: list[int] = []
    best: list[tuple[int, int]] = []
    before = []
    for i, (_, right, weight) in enumerate(pairs):
        at = bisect.bisect_left(ends, right)
        total, last = best[at - 1] if at else (0, -1)
        before.append(last)
        beaten = at
        while beaten < len(ends) and best[beaten][0] <= total + weight:
            beaten += 1
        ends[at:beaten] = [right]
        best[at:beaten] = [(total + weight, i)]
    chosen, i = [], best[-1][1] if best else -1
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return chosen


def tree_matching(one: list[tuple[int, str]], two: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the largest top-down, order-keeping match of two outlines.

    Outlines are (parent, name), parents first.  As siblings have different names, a node
    has one possible partner below its parent's.  Pairs are weighed from the leaves up and
    chosen from the root down, without recursion.  Returns places of ``one`` with those of ``two``.
    """
    if one == two:
        return {i: i for i in range(len(one))}
    if not one or not two:
        return {}
    places = {node: i for i, node in enumerate(two)}
    partner = {0: 0}
    below: dict[int, list[int]] = {}
    for i, (parent, name) in enumerate(one[1:], 1):
        other = places.get((partner.get(parent, -1), name))
        if other:
            partner[i] = other
            below.setdefault(parent, []).append(i)
    weights, chosen = {}, {}
    for i in reversed(partner):
        children = below.get(i, [])
        pairs = [(child, partner[child], weights[child]) for child in children]
        chosen[i] = [children[k] for k in _heaviest_in_order(pairs)]
        weights[i] = 1 + sum(weights[child] for child in chosen[i])
    matched, waiting = {}, [0]
    while waiting:
        i = waiting.pop()
        matched[i] = partner[i]
        waiting += chosen[i]
    return matched
