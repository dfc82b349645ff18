"""Main text extraction from web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalised by its proportion of link text. The article is the
subtree whose children have the largest density sum. The minimum density on the path from that subtree
to the body is the threshold that other parts of the page must meet to be searched for more content.
"""

import math
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from boreline.llm.arrays import split_batches
from boreline.llm.columns import sanitize_text
from boreline.llm.html_tree import GROUP_TAGS, PARAGRAPH_TAGS, Node, parse

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CLASS_ID_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers describe an element's state rather than its role, as in "has-sidebar" or "comments-open".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_MODIFIER_CLASS_PATTERN = re.compile(r"comments[-_](?:open|closed|enabled|disabled)")
# Tags and class or id words that distinguish an article header from a site header.
_CONTENT_TAGS = frozenset("article main section".split())
_CONTENT_WORDS = frozenset("article entry post story".split())
# Headings that typically start a comment section.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?comments?(?: \(\d+\))?|leave a (?:comment|reply)", re.IGNORECASE
)

# An additional subtree counts as content only if its density sum is at least this fraction of the largest.
_MIN_DENSITY_SUM_RATIO = 0.3
_MENU_LINK_DENSITY = 0.8
# A form with more non-link characters than this may wrap the page, unless an article or headline is outside it.
_MAX_FORM_CHARS = 400
_MAX_BATCH_BYTES = 1 << 22


@dataclass(eq=False)
class _NodeStats:
    """Aggregate statistics for a node's subtree. ``best`` is the node in it with the largest density sum."""

    chars: int
    link_chars: int
    links: int
    has_headline: bool
    tags: int = 0
    unlinked_chars: int = 0
    furniture_chars: int = 0
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    best: Node | None = None
    best_sum: float = 0.0


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning the ``keep`` columns, ``text`` and ``n_chars``.

    Null, empty and boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _MAX_BATCH_BYTES):
            texts = pa.array(
                map(extract_page_text, batch["html"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.select(*keep, sanitize_text("html").alias("html"))
    text_df = html_df.mapInArrow(
        extract_batches, html_df.withColumnRenamed("html", "text").schema
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(page: str) -> str:
    """Return a page's main text blocks in document order, separated by blank lines."""
    nodes = parse(page)
    articles = _find_outermost_ancestors(nodes, {"article"})
    node_stats = _compute_node_stats(nodes, _find_comment_sections(nodes, articles))
    _compute_densities(nodes, node_stats)
    nodes = _remove_boilerplate(nodes, node_stats)
    selected = _include_sparse_content(
        _select_dense_subtrees(nodes, node_stats), nodes, node_stats, articles
    )
    selected = _restrict_to_landmarks(selected, nodes, articles)

    content_nodes = set()
    for node in nodes:
        if node in selected or (
            node.parent in content_nodes and not _is_menu(node, node_stats[node])
        ):
            content_nodes.add(node)
    return "\n\n".join(
        node.text for node in nodes if node.text and node in content_nodes
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_density: float
) -> float:
    """Compute characters per tag, weighted by a log factor that falls to zero as a node becomes all links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    links = max(links, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_density * chars
        + math.e
    )
    return (
        chars / tags * math.log(max((chars + 1) / link_chars * tags / links, 1), base)
    )


def _find_outermost_ancestors(
    nodes: list[Node], tags: Container[str]
) -> dict[Node | None, Node | None]:
    """Map each node to its outermost ancestor-or-self with one of ``tags``, or to ``None`` if there is none."""
    outermost: dict[Node | None, Node | None] = {None: None}
    for node in nodes:
        outermost[node] = outermost[node.parent] or (node if node.tag in tags else None)
    return outermost


def _find_comment_sections(
    nodes: list[Node], articles: dict[Node | None, Node | None]
) -> set[Node]:
    """Find elements that start with a heading such as "12 comments".

    A plain "Comments" heading inside an article is ignored, as it may be one of the article's own sections.
    """
    return {
        container
        for container, heading, block in zip(nodes[1:], nodes[2:], nodes[3:])
        if heading.tag in ("h2", "h3", "h4")
        and block.parent is heading
        and heading.parent is container
        if _COMMENTS_HEADING.fullmatch(block.text)
        and not (articles[container] and block.text.isalpha())
    }


def _compute_node_stats(
    nodes: list[Node], comment_sections: set[Node]
) -> dict[Node, _NodeStats]:
    """Aggregate character and tag counts bottom-up. Elements marked as boilerplate count entirely as links."""
    node_stats = {
        node: _NodeStats(
            len(node.text),
            node.link_chars,
            node.links,
            node.tag in ("h1", "main"),
            tags=node.links,
        )
        for node in nodes
    }
    page_chars = sum(len(node.text) - node.link_chars for node in nodes)
    content_roots = _find_outermost_ancestors(nodes, _CONTENT_TAGS)
    forms = _find_outermost_ancestors(nodes, {"form"})
    words = {node: _get_class_id_words(node) for node in nodes}
    has_landmark = any(
        node.tag in ("article", "h1", "main") and not forms[node] for node in nodes
    )
    for node in reversed(nodes[1:]):
        stats = node_stats[node]
        parent_stats = node_stats[node.parent]
        stats.unlinked_chars += len(node.text) - node.link_chars
        wraps_article = _wraps_article(
            stats, page_chars, is_frame=node.tag == "form" and not has_landmark
        )
        in_content = bool(
            content_roots[node.parent] or _CONTENT_WORDS & words[node.parent]
        )
        stats.is_furniture = node in comment_sections or _is_boilerplate(
            node, words[node], in_content, wraps_article
        )
        if stats.is_furniture:
            stats.link_chars = stats.furniture_chars = stats.chars
            stats.links, stats.has_headline = stats.tags + 1, False
        parent_stats.chars += stats.chars
        parent_stats.unlinked_chars += stats.unlinked_chars
        parent_stats.furniture_chars += stats.furniture_chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.tags += stats.tags + bool(node.tag)
        parent_stats.links += stats.links
        parent_stats.has_headline |= stats.has_headline
    return node_stats


def _compute_densities(nodes: list[Node], node_stats: dict[Node, _NodeStats]) -> None:
    """Compute densities, density sums and each subtree's best node. Ties go to the outer node, then the earlier."""
    body_stats = node_stats[nodes[0]]
    page_link_density = body_stats.link_chars / max(body_stats.chars, 1)
    for node in reversed(nodes):
        stats = node_stats[node]
        if stats.is_furniture or stats.link_chars >= stats.chars:
            stats.best, stats.best_sum = None, 0.0
            continue
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.links, page_link_density
        )
        if (
            node.tag
            and node.tag not in PARAGRAPH_TAGS
            and node.tag not in GROUP_TAGS
            and stats.density_sum >= stats.best_sum
        ):
            stats.best, stats.best_sum = node, stats.density_sum
        if node.parent:
            parent_stats = node_stats[node.parent]
            parent_stats.density_sum += stats.density
            if stats.best and stats.best_sum >= parent_stats.best_sum:
                parent_stats.best, parent_stats.best_sum = stats.best, stats.best_sum


def _remove_boilerplate(
    nodes: list[Node], node_stats: dict[Node, _NodeStats]
) -> list[Node]:
    dropped = set()
    for node in nodes:
        if node.parent in dropped or node_stats[node].is_furniture:
            dropped.add(node)
    return [node for node in nodes if node not in dropped]


def _select_dense_subtrees(
    nodes: list[Node], node_stats: dict[Node, _NodeStats]
) -> set[Node]:
    """Select the best node of each subtree reachable from the body without falling below the density threshold."""
    body_stats = node_stats[nodes[0]]
    threshold, ancestor = math.inf, body_stats.best
    while ancestor:
        threshold = min(threshold, node_stats[ancestor].density)
        ancestor = ancestor.parent

    reachable, selected = {None}, set()
    for node in nodes:
        stats = node_stats[node]
        if node.parent in reachable and stats.density >= threshold:
            reachable.add(node)
            if (
                stats.best
                and stats.best_sum >= _MIN_DENSITY_SUM_RATIO * body_stats.best_sum
            ):
                selected.add(stats.best)
    return selected


def _include_sparse_content(
    selected: set[Node],
    nodes: list[Node],
    node_stats: dict[Node, _NodeStats],
    articles: dict[Node | None, Node | None],
) -> set[Node]:
    """Include headlines and short sections by their position in the tree, since their own density is low.

    If the best subtree is inside an article element, expand the selection to the enclosing articles.
    Otherwise add its sibling sections and, if it has no headline, one from just above it.
    """
    best = node_stats[nodes[0]].best
    if articles[best]:
        return {articles[node] for node in selected if articles[node]}
    if not best or not best.parent:
        return selected
    ancestors = (
        () if node_stats[best].has_headline else (best.parent, best.parent.parent)
    )
    headers = {
        node
        for node in nodes
        if node.parent in ancestors and _is_header(node, _get_class_id_words(node))
    }
    headlines = {
        node
        for node in nodes
        if node.tag == "h1" and (node.parent in ancestors or node.parent in headers)
    }
    sections = {
        node
        for node in nodes
        if node.tag == best.tag == "section" and node.parent is best.parent
    }
    return selected | {
        node
        for node in headlines | sections
        if 2 * node_stats[node].link_chars < node_stats[node].chars
    }


def _restrict_to_landmarks(
    selected: set[Node], nodes: list[Node], articles: dict[Node | None, Node | None]
) -> set[Node]:
    """If the first unlinked headline is in an article or main element, drop selected nodes outside such elements."""
    headline = next(
        (
            node
            for node in nodes
            if node.text and node.parent.tag == "h1" and not node.links
        ),
        None,
    )
    if articles[headline]:
        return {articles[headline], *(node for node in selected if articles[node])}
    main_roots = _find_outermost_ancestors(nodes, {"main"})
    if main_roots[headline]:
        return {node for node in selected if main_roots[node]} or {main_roots[headline]}
    return selected


def _wraps_article(stats: _NodeStats, page_chars: int, is_frame: bool) -> bool:
    """Check whether an element appears to wrap the article.

    It must contain the headline or be a long wrapper form, and have more non-link, non-boilerplate text
    than there is non-link text outside it.
    """
    content_chars = stats.chars - stats.link_chars
    is_candidate = stats.has_headline or (is_frame and content_chars > _MAX_FORM_CHARS)
    return is_candidate and content_chars > page_chars - stats.unlinked_chars


def _is_boilerplate(
    node: Node, words: set[str], in_content: bool, wraps_article: bool
) -> bool:
    """Check whether an element is boilerplate. Form, role, class and id hints are ignored if it wraps the article."""
    is_site_header = (
        _is_header(node, words) and not in_content and _CONTENT_WORDS.isdisjoint(words)
    )
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and is_site_header):
        return True
    has_boilerplate_name = is_site_header or not _BOILERPLATE_WORDS.isdisjoint(words)
    return not wraps_article and (
        has_boilerplate_name
        or node.tag == "form"
        or node.attributes.get("role") in _BOILERPLATE_ROLES
    )


def _is_header(node: Node, words: set[str]) -> bool:
    return node.tag == "header" or "header" in words


def _get_class_id_words(node: Node) -> set[str]:
    """Return the lowercased words in an element's classes and id that identify its role, excluding modifiers."""
    keywords = set()
    for (
        name
    ) in f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".split():
        if not _MODIFIER_CLASS_PATTERN.fullmatch(name):
            words = map(str.lower, _CLASS_ID_WORD_PATTERN.findall(name))
            keywords.update(takewhile(lambda word: word not in _MODIFIER_WORDS, words))
    return keywords


def _is_menu(node: Node, stats: _NodeStats) -> bool:
    """Check whether a content element not marked as boilerplate is just a list of links."""
    link_chars = stats.link_chars - stats.furniture_chars
    total_chars = stats.chars - stats.furniture_chars
    return (
        node.tag in ("div", "ol", "ul")
        and stats.links > 1
        and link_chars > _MENU_LINK_DENSITY * total_chars
    )
