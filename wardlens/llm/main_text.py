"""Locate the main content of a page after removing its site template.

These functions operate on *weights*, one per node. A leaf that has not been filtered out has a
weight of its non-link character count plus one; all other nodes have a weight of zero.
"""

from __future__ import annotations

import math
from collections.abc import Container, Iterable, Sequence
from itertools import compress
from typing import NamedTuple

from wardlens.llm.html_blocks import (
    ARTICLE,
    COMMENTS,
    CONTAINER,
    FORM,
    FURNITURE,
    HEADING,
    MAIN,
    TITLE,
    Node,
)

Nodes = Sequence[Node]
Weights = list[int]

# Override the markup only if the alternative has more than this many times the text it would keep.
_MARKUP_OVERRIDE_RATIO = 4
# Notices and form labels fall below this weight.
_MIN_ARTICLE_WEIGHT = 200
# Without semantic markup, the core content is the smallest container with this fraction of the text.
_CORE_CONTENT_RATIO = 0.6


class ContentSelection(NamedTuple):
    """The ``weights`` of the main content, and whether semantic markup identified it."""

    weights: Weights
    is_marked: bool


def weights_without_template(
    nodes: Nodes, template_hashes: Container[bytes] = ()
) -> Weights:
    """Compute node weights, zeroing out subtrees whose hash is in ``template_hashes``."""
    weights = [node.chars and node.chars - node.link_chars + 1 for node in nodes]
    if not template_hashes:
        return weights
    is_template = [
        node.place in template_hashes or node.content in template_hashes
        for node in nodes
    ]
    return _drop_masked(weights, _propagate_marks(nodes, is_template))


def select_main_content(nodes: Nodes, weights: Weights) -> ContentSelection:
    """Drop boilerplate and select the content marked up as main or article.

    If there is none, keep everything except link-heavy blocks.
    """
    kinds = [node.kind for node in nodes]
    weights = _drop_masked(weights, _boilerplate_mask(nodes, kinds, weights))
    main_weights = (
        _keep_masked(weights, _inside_kind_mask(nodes, kinds, MAIN))
        if MAIN in kinds
        else []
    )
    weights = main_weights if any(main_weights) else weights
    is_article = False
    if ARTICLE in kinds:
        weights, is_article = _select_article(nodes, kinds, weights, any(main_weights))
    if is_article or any(main_weights):
        return ContentSelection(weights, True)
    return ContentSelection(
        _drop_masked(weights, (2 * node.link_chars > node.chars for node in nodes)),
        False,
    )


def estimate_core_content(nodes: Nodes, selection: ContentSelection) -> Weights:
    """Estimate the main content, narrowing pages without semantic markup by text distribution.

    The heuristic is too aggressive for a single page, but reveals a site's layout when aggregated
    over many of its pages.
    """
    weights, is_marked = selection
    if is_marked or not any(weights):
        return weights
    sums = subtree_sums(nodes, weights)
    threshold = _CORE_CONTENT_RATIO * sums[0]
    core_idx = max(
        i
        for i, node in enumerate(nodes)
        if node.kind >= CONTAINER and sums[i] > threshold
    )
    in_core = _propagate_marks(nodes, (i == core_idx for i in range(len(nodes))))
    preceding_leaves = [i for i in range(core_idx) if weights[i]]
    headlines = [
        i for i in range(core_idx + sum(in_core)) if nodes[i].kind == TITLE and sums[i]
    ]
    headlines = (
        headlines
        or [i for i in preceding_leaves[-1:] if nodes[i].kind == HEADING]
        or [core_idx]
    )
    return _keep_masked(
        weights,
        (in_core[i] or headlines[-1] <= i < core_idx for i in range(len(nodes))),
    )


def subtree_sums(nodes: Nodes, values: Iterable[int]) -> list[int]:
    """Return the sum of ``values`` over each node's subtree."""
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _boilerplate_mask(nodes: Nodes, kinds: list[int], weights: Weights) -> list[int]:
    """Flag nodes inside boilerplate elements, exempting elements that just wrap the main content."""
    candidate_mask = _propagate_marks(nodes, [kind >= FURNITURE for kind in kinds])
    if {MAIN, ARTICLE, FORM}.isdisjoint(compress(kinds, candidate_mask)):
        return candidate_mask
    outside_sums = subtree_sums(nodes, _drop_masked(weights, candidate_mask))
    has_content_outside = not {MAIN, ARTICLE}.isdisjoint(compress(kinds, outside_sums))
    threshold = (
        math.inf if has_content_outside else _MARKUP_OVERRIDE_RATIO * outside_sums[0]
    )

    # Per node, excluding nested boilerplate: the total weight and the largest main or article weight.
    text_weight = list(weights)
    content_weight = [0.0] * len(nodes)
    is_boilerplate = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        kind, parent = nodes[i].kind, nodes[i].parent
        if text_weight[i] and kind in (MAIN, ARTICLE):
            content_weight[i] = math.inf if kind == MAIN else text_weight[i]
        elif kind == FORM:
            is_boilerplate[i] = not content_weight[i] and text_weight[i] <= max(
                threshold, _MIN_ARTICLE_WEIGHT
            )
        elif kind >= FURNITURE and content_weight[i] < math.inf:
            is_boilerplate[i] = kind == COMMENTS or content_weight[i] <= threshold
        if not is_boilerplate[i]:
            text_weight[parent] += text_weight[i]
            content_weight[parent] = max(content_weight[parent], content_weight[i])
    return _propagate_marks(nodes, is_boilerplate)


def _select_article(
    nodes: Nodes, kinds: list[int], weights: Weights, has_main: bool
) -> tuple[Weights, bool]:
    """Select the primary articles, or the text outside the articles if they are only teasers.

    Return the resulting weights and whether articles were selected.
    """
    nearest_article = outermost_article = _propagate_marks(
        nodes, [i * (k == ARTICLE) for i, k in enumerate(kinds)]
    )
    title_mask = _inside_kind_mask(nodes, kinds, TITLE)
    if kinds.count(ARTICLE) > 1:
        weights = _drop_masked(
            weights, _comment_mask(nodes, weights, nearest_article, title_mask)
        )
        article_roots = [
            i * (not nearest_article[node.parent])
            for i, node in zip(nearest_article, nodes)
        ]
        outermost_article = _propagate_marks(nodes, article_roots)

    sizes, title_sizes = _sum_by_group(outermost_article, weights), _sum_by_group(
        outermost_article, _keep_masked(weights, title_mask)
    )
    if title_sizes and 0 not in title_sizes:
        sizes = {article: sizes[article] for article in title_sizes}
    outside_size = sizes.pop(0, 0)
    max_size = max(sizes.values(), default=0)
    threshold = (
        max_size
        if has_main
        else max(_MARKUP_OVERRIDE_RATIO * max_size, _MIN_ARTICLE_WEIGHT)
    )
    if outside_size > threshold or not max_size:
        return _drop_masked(weights, outermost_article), False
    primary_articles = {
        article for article, size in sizes.items() if 2 * size >= max_size
    }
    return (
        _keep_masked(
            weights, [article in primary_articles for article in outermost_article]
        ),
        True,
    )


def _comment_mask(
    nodes: Nodes, weights: Weights, nearest_article: list[int], title_mask: list[int]
) -> list[int]:
    """Flag comments, i.e. articles nested in an article that has its own body text.

    A nested article is exempt if it contains a title and the outer article does not.
    """
    heading_mask = _propagate_marks(
        nodes, (node.kind in (TITLE, HEADING) for node in nodes)
    )
    body_sizes = _sum_by_group(nearest_article, _drop_masked(weights, heading_mask))
    title_sizes = _sum_by_group(nearest_article, _keep_masked(weights, title_mask))

    def is_comment(i: int, node: Node) -> bool:
        outer_article = nearest_article[node.parent]
        has_title = i in title_sizes and outer_article not in title_sizes
        return (
            node.kind == ARTICLE
            and outer_article > 0
            and outer_article in body_sizes
            and not has_title
        )

    return _propagate_marks(nodes, map(is_comment, range(len(nodes)), nodes))


def _inside_kind_mask(nodes: Nodes, kinds: list[int], target_kind: int) -> list[int]:
    return _propagate_marks(nodes, [kind == target_kind for kind in kinds])


def _propagate_marks(nodes: Nodes, marks: Iterable[int]) -> list[int]:
    """Return each node's mark, with unmarked nodes inheriting from their nearest marked ancestor."""
    propagated = list(marks)
    for i, node in enumerate(nodes):
        if propagated[node.parent] and not propagated[i]:
            propagated[i] = propagated[node.parent]
    return propagated


def _keep_masked(weights: Weights, mask: Iterable[int]) -> Weights:
    return [weight if flag else 0 for weight, flag in zip(weights, mask)]


def _drop_masked(weights: Weights, mask: Iterable[int]) -> Weights:
    return [0 if flag else weight for weight, flag in zip(weights, mask)]


def _sum_by_group(groups: list[int], weights: Weights) -> dict[int, int]:
    sums = {}
    for group, weight in compress(zip(groups, weights), weights):
        sums[group] = sums.get(group, 0) + weight
    return sums
