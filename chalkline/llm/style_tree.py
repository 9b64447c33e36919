"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree by deriving each layout element's id from its host and
path. Layout and text that repeat across a site are boilerplate, and the parts that vary are content:

- A node's *presentation importance* is the entropy of its child layouts.
- Its *content importance* is one minus the entropy of its text blocks' distribution across pages.
- A subtree's importance blends its presentation importance with the importance of its contents.

The tree is stored as a table and merged by aggregation, so it tolerates skewed hosts. Importance is
rolled up once per distinct page layout. Pages are parsed twice, which is cheaper than storing their trees.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    first,
    inline,
    lit,
    log,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from chalkline.llm.arrays import TextBuffer
from chalkline.llm.dom import TEXT_STRUCTURE_TAGS, Page
from chalkline.llm.tasks import Columns, add_text_columns, map_groups, temp_column_name
from chalkline.llm.urls import url_host
from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize_and_clean_up, materialize

IMPORTANCE_THRESHOLD = 0.7
ATTENUATION = 0.9

_NOISE_CHARS = 20
_DIGITS_AS_ZEROS = bytes.maketrans(b"123456789", b"000000000")
_OUTLINE_SCHEMA = (
    "layout bigint, "
    "nodes array<struct<node: bigint, parent: int, is_furniture: boolean, is_article: boolean, "
    "is_structure: boolean, style: bigint, link_chars: bigint>>, "
    "blocks array<struct<node: bigint, block: bigint, chars: bigint>>"
)


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Replace each page's ``html`` with ``text``: the blocks of its important subtrees, in order, joined by spaces.

    The page's main text node is always kept, and subtrees below ``threshold`` times its importance are pruned.
    Ads and comments vary just like content, and a host may have only one page, so markup is also used:
    links add no importance, and neither does boilerplate such as ``nav`` or ``class="comments"``, nor
    anything outside an ``article`` or ``main`` element when one exists. An article's own paragraphs are kept,
    as are plain lists and tables among kept paragraphs.

    Null or empty ``html`` gives empty text. Pages without a host are treated as one site, and duplicate pages
    within a site are counted once. Returns one row per input row, regardless of id; empty input gives no rows.
    """
    row_col = temp_column_name()
    passthrough = struct(
        *(
            pages[f"`{name.replace('`', '``')}`"]
            for name in pages.drop("html", "text").columns
        )
    )
    with_host = pages.select(
        passthrough.alias(row_col), url_host(col("url")).alias("host"), "html"
    )
    layout_masks = materialize_and_clean_up(
        pages.sparkSession,
        lambda: _classify_layouts(with_host.drop(row_col), threshold),
    )
    parsed = add_text_columns(
        with_host,
        _extract_blocks,
        "layout bigint, blocks array<struct<node: int, text: string>>",
        text="html",
        also=["host"],
    ).select(
        row_col, "layout", "blocks", xxhash64(f"{row_col}.url", "blocks").alias("luck")
    )
    with_masks = lookup(
        parsed,
        layout_masks,
        "layout",
        spread_by="luck",
        frequency="n_uses",
        stored=True,
    )
    content_blocks = F.filter(
        "blocks", lambda block: substring("kept", block["node"] + 1, 1) == lit(b"\x01")
    )
    return with_masks.select(
        f"{row_col}.*", array_join(content_blocks["text"], " ").alias("text")
    )


def _classify_layouts(pages: DataFrame, threshold: float) -> DataFrame:
    """Return each ``layout`` with its page count (``n_uses``) and a content mask of one byte per node (``kept``)."""
    outlines = add_text_columns(
        pages, _extract_outlines, _OUTLINE_SCHEMA, text="html", also=["host"]
    ).drop("host", "html")
    by_page_hash = outlines.withColumn("page", xxhash64("layout", "blocks")).groupBy(
        "page"
    )
    first_values = [first(column).alias(column) for column in outlines.columns]
    outlines = materialize(
        by_page_hash.agg(*first_values, count("*").alias("n_uses")).drop("page")
    )
    layouts = outlines.groupBy("layout").agg(
        F.sum("n_uses").alias("n_uses"), first("nodes").alias("nodes")
    )
    layout_nodes = (
        layouts.select("layout", "n_uses", posexplode("nodes"))
        .select("*", "col.*")
        .drop("col", "link_chars")
    )

    def compute_masks(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        nodes = batch.to_pylist()
        masks = [
            bytes(_select_content_nodes(nodes[start:end], threshold))
            for start, end in pairwise(offsets)
        ]
        yield *batch.select(["layout", "n_uses"]).take(offsets[:-1]).columns, masks

    node_stats = lookup(
        layout_nodes, _build_style_tree(outlines), "node", spread_by="layout"
    )
    return map_groups(
        node_stats,
        ["layout"],
        ["pos"],
        compute_masks,
        "layout bigint, n_uses bigint, kept binary",
    )


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return one row per style tree node across all sites, with the aggregates needed for both entropies."""
    page_count = col("pages")
    presentation = (
        outlines.select(inline("nodes"))
        .groupBy("node", "style")
        .agg(count("*").alias("pages"), F.sum("link_chars").alias("link_chars"))
        .groupBy("node")
        .agg(
            F.sum(page_count).alias("n_pages"),
            count("*").alias("n_styles"),
            F.sum(page_count * log(page_count)).alias("style_spread"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    content = (
        outlines.select(inline("blocks"))
        .groupBy("node", "block")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum(col("chars") * log(page_count)).alias("text_spread"),
        )
    )
    return presentation.join(content, "node", "left").fillna(0)


def _select_content_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the layout's nodes whose direct text should be kept."""
    eligible = _flag_eligible_nodes(nodes)
    weights = [
        node["chars"] / node["n_pages"] * is_eligible
        for node, is_eligible in zip(nodes, eligible)
    ]
    content_scores = [
        _content_importance(node, nodes[max(node["parent"], 0)]["n_pages"])
        for node in nodes
    ]
    weighted_scores = [
        weight * importance for weight, importance in zip(weights, content_scores)
    ]
    if not any(weighted_scores):
        return [False] * len(nodes)
    main_index = weighted_scores.index(max(weighted_scores))
    min_importance = threshold * content_scores[main_index]

    subtree_weights = list(weights)
    subtree_totals = list(weighted_scores)
    contains_main = [i == main_index for i in range(len(nodes))]
    keep_subtree = [False] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        importance = (
            _blend_importance(node, subtree_totals[i] / subtree_weights[i])
            if subtree_weights[i]
            else 0.0
        )
        keep_subtree[i] = contains_main[i] or importance >= min_importance
        if i:
            subtree_weights[node["parent"]] += subtree_weights[i]
            subtree_totals[node["parent"]] += subtree_weights[i] * importance
            contains_main[node["parent"]] |= contains_main[i]

    mask = []
    for i, node in enumerate(nodes):
        keep_subtree[i] &= keep_subtree[max(node["parent"], 0)]
        is_content = (
            keep_subtree[i]
            and weights[i] > 0
            and _blend_importance(node, content_scores[i]) >= min_importance
        )
        is_content_structure = (
            node["is_structure"]
            and mask[node["parent"]]
            and eligible[i]
            and _prose_ratio(node) >= threshold
        )
        mask.append(i == main_index or is_content or is_content_structure)
    return mask


def _flag_eligible_nodes(nodes: list[dict]) -> list[bool]:
    """Flag the nodes that are eligible to be content based on their markup.

    Some sites wrap the whole page in a form or a ``sidebar-layout``, so a node's boilerplate flag is ignored
    if the node contains other boilerplate and there is almost no text outside it.
    """
    subtree_chars = [node["chars"] / node["n_pages"] for node in nodes]
    contains_boilerplate = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        subtree_chars[nodes[i]["parent"]] += subtree_chars[i]
        contains_boilerplate[nodes[i]["parent"]] |= (
            contains_boilerplate[i] or nodes[i]["is_furniture"]
        )
    in_boilerplate, in_article = [False], [False]
    for i, node in enumerate(nodes[1:], 1):
        is_wrapper = (
            contains_boilerplate[i]
            and subtree_chars[0] - subtree_chars[i] < _NOISE_CHARS
        )
        in_boilerplate.append(
            (node["is_furniture"] and not is_wrapper) or in_boilerplate[node["parent"]]
        )
        in_article.append(
            (node["is_article"] or in_article[node["parent"]])
            and not in_boilerplate[-1]
        )
    has_article = any(
        inside and node["chars"] for inside, node in zip(in_article, nodes)
    )
    return in_article if has_article else [not inside for inside in in_boilerplate]


def _content_importance(node: dict, n_pages: int) -> float:
    """Score a node from 0 (links, or text repeated on all ``n_pages``) to 1 (prose unique to each page)."""
    if node["is_article"] or not node["chars"]:
        return 1.0
    entropy = node["text_spread"] / node["chars"] / math.log(n_pages + 1)
    return (1 - entropy) * _prose_ratio(node)


def _prose_ratio(node: dict) -> float:
    """Return one minus the squared link density: near 1 for text with few links, and 0 for link-only text."""
    return max(1 - (node["link_chars"] / max(node["chars"], 1)) ** 2, 0.0)


def _blend_importance(node: dict, inner_importance: float) -> float:
    """Raise ``inner_importance`` towards the node's presentation importance, which gains weight with more styles."""
    n_pages = node["n_pages"]
    presentation = (
        1 - node["style_spread"] / n_pages / math.log(n_pages) if n_pages > 1 else 1.0
    )
    weight = ATTENUATION ** node["n_styles"]
    return max(
        (1 - weight) * presentation + weight * inner_importance, inner_importance
    )


def _parse_pages(
    markup: TextBuffer, hosts: pa.Array
) -> Iterator[tuple[Page, list[int], int]]:
    """Yield each parsed page with its node ids in the site's style tree and its layout id."""
    for html, host in zip(markup.to_arrow().to_pylist(), hosts.to_pylist()):
        page = Page(html.decode())
        sibling_counts = Counter((node.parent, node.label) for node in page.nodes)
        seen_counts = Counter()
        node_ids = [_hash(host.encode())]
        for node in page.nodes[1:]:
            key = node.parent, node.label
            seen_counts[key] += 1
            path = (
                node_ids[node.parent],
                node.label,
                node.is_furniture,
                seen_counts[key],
                sibling_counts[key],
            )
            node_ids.append(_hash(repr(path).encode()))
        yield page, node_ids, _hash(repr(node_ids).encode())


def _extract_outlines(markup: TextBuffer, hosts: pa.Array) -> Columns:
    rows = []
    for page, node_ids, layout_id in _parse_pages(markup, hosts):
        nodes, block_chars = [], Counter()
        for node_id, node in zip(node_ids, page.nodes):
            style_hash = _hash(" ".join(node.style).encode())
            flags = (
                node.is_furniture,
                node.is_article,
                node.label in TEXT_STRUCTURE_TAGS,
            )
            nodes.append((node_id, node.parent, *flags, style_hash, node.link_chars))
        for node, text in page.blocks:
            # Normalize digits so sentences differing only by a date or counter match. Standalone numbers stay distinct.
            normalized = text.encode().translate(
                _DIGITS_AS_ZEROS if " " in text else None
            )
            block_chars[node_ids[node], _hash(normalized)] += len(text)
        rows.append(
            (
                layout_id,
                nodes,
                [(*block_key, chars) for block_key, chars in block_chars.items()],
            )
        )
    return [*zip(*rows)]


def _extract_blocks(markup: TextBuffer, hosts: pa.Array) -> Columns:
    return [
        *zip(
            *(
                (layout_id, page.blocks)
                for page, _, layout_id in _parse_pages(markup, hosts)
            )
        )
    ]


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1
