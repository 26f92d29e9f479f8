"""Select the main content nodes of a page layout using statistics from the site's style tree.

A node's importance combines its content and presentation entropies. Its mass is its typical text
length weighted by importance. The article is the subtree around the highest mass. All other
subtrees are pruned, while those inside the article are pruned only on evidence of boilerplate.
Markup roles only scale an element's mass, so enough important text can outweigh any role.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from starloom.llm.page_tree import (
    ARTICLE,
    BOX,
    CELL,
    DOUBTFUL,
    FLOW,
    FURNITURE,
    NO_HEADING,
    UNMARKED,
)

# Weight of presentation entropy in a node's importance. Content entropy makes up the rest.
PRESENTATION_WEIGHT = 0.25
# Minimum ratio at which one importance or mass is considered comparable to another.
COMPARABLE_RATIO = 0.5
ROLE_WEIGHTS = {FURNITURE: 0.1, DOUBTFUL: 0.5}
# The weight of text outside the article or main element, on a page whose markup declares one.
OUTSIDE_WEIGHT = 0.5
# Minimum content entropy of a declared article, which may be duplicated across its site.
DECLARED_CONTENT = 0.4
# The mass of a list, such as a comment thread, scales with its item count raised to this power.
LIST_GROWTH = 0.25
# A node must appear on this many pages before its entropies can identify template content.
MIN_EVIDENCE_PAGES = 3
# Minimum mass, in characters, for content marked as boilerplate to be accepted as the article.
MIN_MISLABELLED_MASS = 30


@dataclass(eq=False, slots=True)
class Node:
    """A ``LayoutNode`` combined with its style tree statistics and the scores derived from both."""

    node: int
    parent: Node | None
    position: int
    kin: int
    role: int
    kind: int
    heading: int
    has_body: bool
    pages: int
    presentation: float
    content: float
    mean_chars: float
    mean_items: float
    link_share: float
    weight: float = 1
    importance: float = 0
    mass: float = 0
    is_declared: bool = False
    # Aggregates over the node and all its descendants.
    branch_mass: float = 0
    branch_importance: float = 0
    branch_heading: int = NO_HEADING
    branch_has_body: bool = False

    @property
    def has_text(self) -> bool:
        """Whether the node has text of its own in this layout."""
        return self.has_body or self.heading < NO_HEADING

    def lineage(self) -> Iterator[Node]:
        """Yield the node and then its ancestors."""
        node = self
        while node:
            yield node
            node = node.parent


def select_content_nodes(
    layout: Iterable[Mapping[str, Any]], threshold: float
) -> list[int]:
    """Return the ids of the layout nodes whose text is kept, based on site-level statistics."""
    nodes = _score_nodes(layout)
    core = _find_core_node(nodes)
    if core is None:
        return []
    headline = _find_headline(nodes, core)
    article_root = _find_article_root(nodes, core, headline)
    core_path = set(core.lineage())
    protected = core_path.union(headline.lineage())
    selected = {article_root}

    def should_keep(branch: Node) -> bool:
        if branch in protected or branch.kind == CELL:
            return True
        # Keep static labels within variable text, as well as running text and headings.
        is_box = (
            branch.parent in protected and branch.kind == BOX and branch.branch_has_body
        )
        is_below_threshold = branch.branch_importance < threshold * core.importance
        if is_below_threshold and (is_box or branch.role < UNMARKED):
            return False
        remaining_mass = article_root.branch_mass - branch.branch_mass
        return (
            branch.role != FURNITURE
            or branch.branch_mass >= COMPARABLE_RATIO * remaining_mass
        )

    banner = min(
        protected - core_path, key=lambda node: node.position, default=article_root
    )
    if article_root.role != ARTICLE:
        # If the title is in a separate banner, the article starts at that banner.
        leading_nodes = set(nodes[banner.position : article_root.position]) - core_path
        selected.update(
            node
            for node in leading_nodes
            if node.parent is banner.parent and should_keep(node)
        )
    for node in nodes:
        if node.parent in selected and should_keep(node):
            selected.add(node)
    return [
        node.node
        for node in nodes
        if node.has_text and (node in selected or node is headline)
    ]


def _score_nodes(layout: Iterable[Mapping[str, Any]]) -> list[Node]:
    """Compute importance and mass for each node and return the nodes in document order."""
    nodes_by_id: dict[int, Node] = {}
    for stats in sorted(layout, key=lambda stats: stats["position"]):
        nodes_by_id[stats["node"]] = Node(
            **{**stats, "parent": nodes_by_id.get(stats["parent"])}
        )
    root, *descendants = nodes = list(nodes_by_id.values())
    for node in reversed(nodes):
        node.branch_heading = min(node.branch_heading, node.heading)
        if node.parent:
            node.parent.branch_heading = min(
                node.parent.branch_heading, node.branch_heading
            )

    for node in descendants:
        # Teasers and comments are often marked up as articles too, but lack the main heading.
        declares_content = (
            node.role > UNMARKED and node.branch_heading == root.branch_heading
        )
        node.is_declared = declares_content or node.parent.is_declared
        node.weight = (
            1
            if declares_content
            else node.parent.weight * ROLE_WEIGHTS.get(node.role, 1)
        )
    outside_weight = OUTSIDE_WEIGHT if any(node.is_declared for node in nodes) else 1
    for node in reversed(nodes):
        node.weight *= 1 if node.is_declared else outside_weight
        if node.has_text:
            node.importance = _compute_importance(node)
            effective_chars = node.mean_chars * node.mean_items ** (LIST_GROWTH - 1)
            node.mass = node.weight * node.importance * effective_chars
        node.branch_mass += node.mass
        node.branch_importance = max(node.branch_importance, node.importance)
        node.branch_has_body |= node.has_body
        if parent := node.parent:
            parent.branch_mass += node.branch_mass
            parent.branch_importance = max(
                parent.branch_importance, node.branch_importance
            )
            parent.branch_has_body |= node.branch_has_body
    return nodes


def _compute_importance(node: Node) -> float:
    content_entropy = node.content
    if node.is_declared:
        # Within an article, only nodes shared by most articles can be template content.
        rarity = 1 - node.pages / node.parent.pages if node.parent.is_declared else 0
        content_entropy = max(
            content_entropy, rarity, DECLARED_CONTENT * (node.role == ARTICLE)
        )
    entropy = content_entropy + PRESENTATION_WEIGHT * (
        node.presentation - content_entropy
    )
    return entropy * (1 - node.link_share)


def _find_core_node(nodes: list[Node]) -> Node | None:
    """Return the node most likely to contain article text, or ``None`` if none qualifies.

    An article body may be split across many similar containers, so mass is summed by ``kin`` group.
    """
    group_mass = defaultdict(float)
    for node in nodes:
        group_mass[node.kin] += node.mass
    representatives = {
        node.kin: node for node in sorted(nodes, key=lambda node: node.mass)
    }.values()
    core = max(
        representatives,
        key=lambda node: node.weight * node.importance**2 * group_mass[node.kin],
    )
    is_marked_boilerplate = core.weight <= ROLE_WEIGHTS[FURNITURE] and core.heading > 1
    if core.mass == 0 or (
        is_marked_boilerplate and group_mass[core.kin] < MIN_MISLABELLED_MASS
    ):
        return None
    return core


def _find_headline(nodes: list[Node], core: Node) -> Node:
    """Return the last highest-level non-template heading up to ``core``, defaulting to ``core``."""

    def is_headline_candidate(node: Node) -> bool:
        is_reliable_h1 = node.heading == 1 and node.pages >= MIN_EVIDENCE_PAGES
        is_important = node.importance >= COMPARABLE_RATIO * core.importance
        return is_important and (
            is_reliable_h1 or node.weight >= COMPARABLE_RATIO * core.weight
        )

    if core.branch_heading == 1:
        return core
    max_level = min(core.branch_heading, NO_HEADING - 1)
    preceding = (
        node for node in reversed(nodes[: core.position]) if node.heading <= max_level
    )
    return min(
        filter(is_headline_candidate, preceding),
        key=lambda node: node.heading,
        default=core,
    )


def _find_article_root(nodes: list[Node], core: Node, headline: Node) -> Node:
    """Return the root of the subtree containing the core node and the rest of its article."""
    if declared_article := next(
        (node for node in core.lineage() if node.role == ARTICLE), None
    ):
        return declared_article
    if (
        core.pages < MIN_EVIDENCE_PAGES
        and min(headline.heading, core.branch_heading) > 1
    ):
        return next(
            node for node in core.lineage() if node.role > UNMARKED or not node.parent
        )

    core_path = set(core.lineage())
    common_ancestors: dict[Node, Node] = {}
    for node in nodes:
        common_ancestors[node] = (
            node if node in core_path else common_ancestors[node.parent]
        )
    start = headline.position if headline.branch_heading == 1 else 0
    candidate_roots = [
        common_ancestors[node]
        for node in nodes
        if node in core_path or (node.kin == core.kin and node.position >= start)
        if node.importance >= COMPARABLE_RATIO * core.importance
        if node.mass >= COMPARABLE_RATIO**2 * core.mass
    ]
    # A title in a separate banner must not expand the article to the whole page.
    if headline in core_path or common_ancestors[headline].parent:
        candidate_roots.append(common_ancestors[headline])
    outermost = min([core, *candidate_roots], key=lambda node: node.position)
    # A paragraph, header or data row is only part of an article and cannot be its root.
    fragment_kinds = (FLOW, CELL) if core.mean_items > 1 else (FLOW,)
    return next(node for node in outermost.lineage() if node.kind not in fragment_kinds)
