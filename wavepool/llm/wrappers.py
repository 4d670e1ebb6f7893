"""Wrapper induction: union-free regular expressions that describe a site's pages (Crescenzi et al., 2001).

An expression is a sequence of elements and text slots, any part of which may be optional or repeated.
It has no alternation. A page is an expression that matches only itself, and aligning two expressions
produces one that matches the pages of both:

- differing texts become a variable slot, while recurring texts belong to the template;
- consecutive subsequences with the same structure become a repeated group;
- any other node that is missing on one side becomes optional.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

TEXT, LINK, GROUP = "#text", "#link", "#group"

# Maximum number of members in a repeated group. Each member may itself be repeated.
_MAX_REPEAT_PERIOD = 4
_SMALL_TEXT_COUNT = 16
_MIN_RECURRING_SHARE = 1 / 64


@dataclass(slots=True, eq=False)
class Node:
    """An element, group or text slot, with its occurrence statistics.

    An element's ``label`` is its tag followed by the names that the page assigns to it. A slot stores checksums
    in ``texts``, which is cleared once there are too many. For a single page it also stores indices in ``blocks``.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    n_pages: int = 1
    n_seen: int = 1
    n_chars: int = 0
    texts: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The tag part of the label."""
        return self.label.partition(" ")[0]

    def members(self) -> list["Node"]:
        """Return the children, with groups recursively flattened."""
        return [
            node
            for child in self.children
            for node in (child.members() if child.label == GROUP else [child])
        ]

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        rendered = {TEXT: TEXT, LINK: LINK, GROUP: inner}.get(
            self.label, f"<{self.label}>{inner}</{self.tag}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({rendered}){quantifier}" if quantifier else rendered


def to_json(node: Node) -> str:
    """Serialize an expression to JSON for storage in a string column."""

    def to_list(n: Node) -> list:
        stats = n.n_pages, n.n_seen, n.n_chars, n.texts
        return [
            n.label,
            [to_list(child) for child in n.children],
            +n.optional,
            +n.repeated,
            *stats,
            n.blocks,
        ]

    return json.dumps(to_list(node), separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize an expression written by ``to_json``."""

    def build_node(label: str, children: list, *rest) -> Node:
        return Node(label, [build_node(*child) for child in children], *rest)

    return build_node(*json.loads(text))


def collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse consecutive sibling subsequences with the same structure into repeated nodes."""
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        if len(nodes) < 2 * period:
            break
        keys = [_text_path_key(node) for node in nodes]
        collapsed = []
        start = 0
        while start < len(nodes):
            pattern = keys[start : start + period]
            end = start + period
            if keys[end : end + period] != pattern:
                collapsed.append(nodes[start])
                start += 1
                continue
            repeat = _group_nodes(nodes[start:end])
            while keys[end : end + period] == pattern:
                _merge_node(
                    repeat, _group_nodes(nodes[end : end + period]), same_page=True
                )
                end += period
            repeat.repeated, start = True, end
            collapsed.append(repeat)
        nodes = collapsed
    return nodes


def generalize(wrapper: Node, sample: Node) -> Node:
    """Generalize ``wrapper`` in place to also match ``sample``, a page or wrapper that must not be reused."""
    _merge_node(wrapper, sample, same_page=False)
    return wrapper


def iter_matching_nodes(page: Node, wrapper: Node) -> Iterator[tuple[Node, Node]]:
    """Yield a (page node, wrapper node) pair for each page node that aligns with the wrapper."""
    yield page, wrapper
    if page.children:
        for page_node, wrapper_node in _align(page.members(), wrapper.members()):
            if page_node and wrapper_node:
                yield from iter_matching_nodes(page_node, wrapper_node)


def prune_rarest_nodes(wrapper: Node, max_nodes: int) -> Node:
    """Keep the nodes found on the most pages, so that the wrapper stays bounded for a site with no template.

    Nodes that recur in enough of the pages are kept even beyond ``max_nodes``, as page size bounds their number.
    """
    nodes = [wrapper]
    for node in nodes:
        nodes += node.children
        node.blocks = []
    if len(nodes) > max_nodes and wrapper.n_pages > 1:
        retained_nodes = set(sorted(nodes, key=lambda node: -node.n_pages)[:max_nodes])
        retained_nodes.update(
            node
            for node in nodes
            if node.n_pages > max(1, _MIN_RECURRING_SHARE * wrapper.n_pages)
        )
        for node in retained_nodes:
            node.children = [
                child for child in node.children if child in retained_nodes
            ]
    return wrapper


def _group_nodes(nodes: list[Node]) -> Node:
    return (
        nodes[0]
        if len(nodes) == 1
        else Node(GROUP, nodes, n_pages=max(node.n_pages for node in nodes))
    )


def _label_key(node: Node) -> str:
    return (
        "|".join(map(_label_key, node.children)) if node.label == GROUP else node.label
    )


def _text_path_key(node: Node) -> str:
    """Key a node by the path to its first text, which distinguishes a menu from an article with the same tag."""
    path = node.label
    while node.children and node.label != GROUP:
        node = node.children[0]
        path += ">" + node.label
    return path + _label_key(node)


def _tag_structure_key(node: Node) -> str:
    """Key a node by its own and its members' tags, for sites that generate new names on every page."""
    return " ".join([node.tag, *sorted({member.tag for member in node.members()})])


def _merge_node(node: Node, other: Node, same_page: bool) -> None:
    node.optional |= other.optional
    node.repeated |= other.repeated
    node.n_seen += other.n_seen
    node.n_chars += other.n_chars
    if same_page:
        node.blocks += other.blocks
        node.texts = [
            zlib.crc32(b"%d" % other_crc, crc)
            for crc, other_crc in zip(node.texts, other.texts)
        ]
    else:
        node.n_pages += other.n_pages
        checksums = (
            sorted({*node.texts, *other.texts}) if node.texts and other.texts else []
        )
        node.texts = checksums if len(checksums) <= _SMALL_TEXT_COUNT else []
    if not node.children and not other.children:
        return
    aligned = _align(
        _regroup(node.children, other.children), _regroup(other.children, node.children)
    )
    for left, right in aligned:
        if left and right:
            _merge_node(left, right, same_page)
        else:
            (left or right).optional = True
    node.children = [left or right for left, right in aligned]


def _regroup(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Group each subsequence of ``nodes`` that matches a group in ``other_nodes``."""
    for group in (other for other in other_nodes if other.label == GROUP):
        pattern, regrouped = [_label_key(member) for member in group.children], []
        for node in nodes:
            regrouped.append(node)
            if [
                _label_key(candidate) for candidate in regrouped[-len(pattern) :]
            ] == pattern:
                regrouped[-len(pattern) :] = [_group_nodes(regrouped[-len(pattern) :])]
        nodes = regrouped
    return nodes


def _align(
    left: Sequence[Node],
    right: Sequence[Node],
    key_fns=(_text_path_key, _label_key, _tag_structure_key),
) -> list[tuple]:
    """Align two sequences by the first key, falling back to later keys for unmatched spans. None marks a gap."""
    if not key_fns or not left or not right:
        return [(node, None) for node in left] + [(None, node) for node in right]
    if len(left) == len(right) == 1 and _label_key(left[0]) == _label_key(right[0]):
        return [(left[0], right[0])]
    left_keys = list(map(key_fns[0], left))
    right_keys = list(map(key_fns[0], right))
    if left_keys == right_keys:
        return list(zip(left, right))
    pairs = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        pairs += (
            zip(left[i1:i2], right[j1:j2])
            if opcode == "equal"
            else _align(left[i1:i2], right[j1:j2], key_fns[1:])
        )
    return pairs
