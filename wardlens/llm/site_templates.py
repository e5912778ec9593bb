"""Extract the main text of web pages by detecting and removing each site's template.

Every element subtree is hashed by content and by layout position, and Spark counts the pages per
host that contain each hash. Recurring content is treated as template. Menus, ads and comments vary
in text but not in position, so a recurring position is also template if, across the host's pages,
it lies outside the main text or contains mostly links. Template subtrees are then removed.

A host with too few pages has no template, so its boilerplate is detected from markup instead.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, starmap

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    some,
    when,
)

from wardlens.llm.documents import coalesce_empty
from wardlens.llm.html_blocks import Node, Page, parse_page
from wardlens.llm.main_text import (
    Nodes,
    Weights,
    select_main_content,
    estimate_core_content,
    subtree_sums,
    weights_without_template,
)
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size
from wardlens.operators.joins import MAX_BROADCAST_ROWS, join_on
from wardlens.sources.folders import materialize, materialize_with_cleanup

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SUBTREE = pa.struct([("subtree", pa.binary()), ("in_article", pa.bool_())])
_NODE_STRUCT = struct.Struct("<I8s8sBII")
_VOTE_METRICS = ["weight", "holding", "beside", "chars", "link_chars"]
_VOTE = pa.struct(
    [("subtree", pa.binary()), *((name, pa.int64()) for name in _VOTE_METRICS)]
)


@dataclass(frozen=True)
class TemplateRule:
    """A subtree is recurring if it is on at least ``min_pages`` and ``min_share`` of a host's pages.

    Attributes:
        min_share_in_article: Higher threshold used inside articles, since articles quote each other.
        max_main_share: A position with a larger share of its pages' main text is never template.
        use_markup: Whether to trust tags such as ``nav`` and ``article``, and names such as
            ``sidebar``. If false, only the counts are used.
    """

    min_pages: int = 5
    min_share: float = 0.25
    min_share_in_article: float = 0.9
    max_main_share: float = 0.05
    use_markup: bool = True


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return each template ``subtree`` hash per ``host``, with its ``pages`` count and ``reason``.

    The reason is ``content`` for a content hash, and ``beside`` or ``links`` for a position hash.
    A host's pages are deduplicated by main text, so mirrors cannot turn an article into template.
    """

    def build_templates() -> DataFrame:
        outlines = materialize(_distinct_outlines(pages, rule.use_markup))
        host_counts = outlines.groupBy("host").agg(count("*").alias("host_pages"))
        content_templates = materialize(
            _find_recurring_content(outlines, host_counts, rule)
        )
        joined = _join_templates(outlines.drop("subtrees"), content_templates)
        return content_templates.union(
            _find_recurring_positions(joined, host_counts, rule)
        )

    return materialize_with_cleanup(pages.sparkSession, build_templates)


def extract_text(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (one block per line) and ``n_chars``.

    ``n_template_blocks`` counts the blocks removed as the host's template. ``n_markup_blocks`` counts
    the other removed blocks: those marked up as boilerplate, those outside the marked article or main
    element, and, if the page marks no such element, those that are mostly links.

    Null or empty html gives empty text, and long pages are not truncated. A page whose url is null
    or has no host has no template. Each input row produces one output row, regardless of its id and
    including duplicates. Other columns are ignored. Empty input gives empty output.
    """
    texts = map_batches(
        _join_templates(_with_host(pages), find_templates(pages, rule)).drop("host"),
        partial(_extract_text_batches, rule.use_markup),
        "page_id long, url string, text string, n_template_blocks long, n_markup_blocks long",
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_markup_blocks"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce_empty("html").alias("html"),
        nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host"),
    )


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    # Each collected list is bounded by 1 / min_share times the host's average hashes per page.
    by_host = templates.groupBy("host").agg(collect_list("subtree").alias("template"))
    if templates.count() <= MAX_BROADCAST_ROWS:
        by_host = broadcast(by_host)
    return join_on(pages, by_host, ["host"], "left")


def _distinct_outlines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Return each page's content hashes and text-free nodes, deduplicated by host and main text."""
    outlines = map_batches(
        _with_host(pages).filter(isnotnull("host")).select("host", "html"),
        partial(_outline_batches, use_markup),
        "host string, main_text binary, outline binary, "
        "subtrees array<struct<subtree: binary, in_article: boolean>>",
    )
    representative = F.min(F.struct("outline", "subtrees")).alias("page")
    return (
        outlines.groupBy("host", "main_text")
        .agg(representative)
        .select("host", "page.*")
    )


def _find_recurring_content(
    outlines: DataFrame, host_counts: DataFrame, rule: TemplateRule
) -> DataFrame:
    counts = outlines.select("host", inline("subtrees")).groupBy("host", "subtree")
    counts = counts.agg(
        count("*").alias("pages"), some("in_article").alias("in_article")
    )
    counts = counts.withColumn("reason", lit("content"))
    return _filter_recurring(counts, col("in_article"), host_counts, rule)


def _find_recurring_positions(
    outlines: DataFrame, host_counts: DataFrame, rule: TemplateRule
) -> DataFrame:
    metric_fields = ", ".join(f"{name}: long" for name in _VOTE_METRICS)
    schema = f"host string, votes array<struct<subtree: binary, {metric_fields}>>"
    votes = map_batches(outlines, _vote_batches, schema)
    weight = col("weight")
    reason = when(2 * col("beside") > weight, "beside")
    reason = reason.when(2 * col("link_chars") > col("chars"), "links")
    counts = (
        votes.select("host", inline("votes"))
        .groupBy("host", "subtree")
        .agg(
            count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in _VOTE_METRICS),
        )
        .withColumn("reason", reason)
        .filter(isnotnull("reason") & (col("holding") <= rule.max_main_share * weight))
    )
    return _filter_recurring(counts, col("reason") == "links", host_counts, rule)


def _filter_recurring(
    counts: DataFrame, in_article: Column, host_counts: DataFrame, rule: TemplateRule
) -> DataFrame:
    min_share = when(in_article, rule.min_share_in_article).otherwise(rule.min_share)
    recurring = join_on(
        counts.filter(col("pages") >= rule.min_pages), host_counts, ["host"]
    )
    recurring = recurring.filter(col("pages") >= min_share * col("host_pages"))
    return recurring.select("host", "subtree", "pages", "reason")


def _outline_batches(use_markup: bool, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        digests, outlines, subtrees = [], [], []
        for html in batch["html"].to_pylist():
            page = parse_page(html, use_markup)
            selection = select_main_content(
                page.nodes, weights_without_template(page.nodes)
            )
            in_article = map(
                bool,
                subtree_sums(page.nodes, estimate_core_content(page.nodes, selection)),
            )
            distinct_subtrees = dict(
                sorted(zip((node.content for node in page.nodes), in_article))
            )
            digests.append(
                xxhash.xxh3_64_digest(
                    _join_text_blocks(page, selection.weights).encode()
                )
            )
            outlines.append(b"".join(starmap(_NODE_STRUCT.pack, page.nodes)))
            subtrees.append(list(distinct_subtrees.items()))
        yield pa.record_batch(
            {"host": batch["host"], "main_text": digests, "outline": outlines}
            | {"subtrees": pa.array(subtrees, pa.list_(_SUBTREE))}
        )


def _vote_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "outline"):
        votes = [
            list(
                _compute_page_votes(
                    list(starmap(Node, _NODE_STRUCT.iter_unpack(outline))),
                    set(template or ()),
                )
            )
            for outline, template in zip(
                *(batch[name].to_pylist() for name in ("outline", "template"))
            )
        ]
        yield pa.record_batch(
            {"host": batch["host"], "votes": pa.array(votes, pa.list_(_VOTE))}
        )


def _compute_page_votes(nodes: Nodes, template: set[bytes]) -> Iterator[tuple]:
    """Yield one vote per layout position on a page, weighted by the size of the page's main text."""
    weights = weights_without_template(nodes, template)
    main_sums = subtree_sums(
        nodes, estimate_core_content(nodes, select_main_content(nodes, weights))
    )
    char_sums = subtree_sums(
        nodes, [weight and node.chars for node, weight in zip(nodes, weights)]
    )
    link_sums = subtree_sums(
        nodes, [weight and node.link_chars for node, weight in zip(nodes, weights)]
    )
    totals: dict[bytes, tuple[int, int, int]] = {}
    for node, main_weight, chars, link_chars in compress(
        zip(nodes, main_sums, char_sums, link_sums), char_sums
    ):
        previous = totals.get(node.place, (0, 0, 0))
        totals[node.place] = (
            previous[0] + main_weight,
            previous[1] + chars,
            previous[2] + link_chars,
        )
    for position, (main_weight, chars, link_chars) in totals.items():
        yield position, main_sums[0], main_weight, (
            0 if main_weight else main_sums[0]
        ), chars, link_chars


def _extract_text_batches(use_markup: bool, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        results = (
            _extract_main_text(parse_page(html, use_markup), set(template or ()))
            for html, template in zip(
                batch["html"].to_pylist(), batch["template"].to_pylist()
            )
        )
        names = ["page_id", "url", "text", "n_template_blocks", "n_markup_blocks"]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *map(pa.array, zip(*results))], names
        )


def _extract_main_text(page: Page, template: set[bytes]) -> tuple[str, int, int]:
    candidate_weights = weights_without_template(page.nodes, template)
    main_weights = select_main_content(page.nodes, candidate_weights).weights
    if not any(main_weights):
        # A rare layout may mark its article at a template position, so retry with content hashes only.
        fallback_weights = weights_without_template(
            page.nodes, template - {node.place for node in page.nodes}
        )
        if (selection := select_main_content(page.nodes, fallback_weights)).is_marked:
            candidate_weights, main_weights = fallback_weights, selection.weights
    n_candidates, n_main = (
        sum(map(bool, weights)) for weights in (candidate_weights, main_weights)
    )
    return (
        _join_text_blocks(page, main_weights),
        len(page.texts) - n_candidates,
        n_candidates - n_main,
    )


def _join_text_blocks(page: Page, weights: Weights) -> str:
    return "\n".join(
        page.texts[index] for index in compress(range(len(weights)), weights)
    )
