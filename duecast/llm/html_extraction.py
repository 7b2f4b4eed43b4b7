"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where elements with the same path of tags and class
names share a node. A node whose text and layout vary across pages is important; one that never
changes is part of the site's template. The tree is a DataFrame with one row per node, built
by aggregation, so no task holds an entire site in memory. Pages with the same nodes share a template.
The tree is joined to templates rather than pages because there are far fewer of them.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm import urls
from duecast.llm.html_pruning import StyleNode, extract_page_text
from duecast.llm.html_tree import Page, hash_text_feature
from duecast.llm.rows import (
    pack_columns,
    with_pushdown_barrier,
    flat_map_rows,
    unpack_columns,
)
from duecast.llm.scratch import Scratch, skew_aware_join, keep
from duecast.llm.text import coalesce_text

# Pseudocount added to each site's page count, so that two or three pages provide only weak evidence.
PRIOR_PAGE_COUNT = 2
# Text is boilerplate if it appears in the same node on this fraction of a site's pages, including the pseudocount.
BOILERPLATE_PAGE_RATIO = 0.8
TEMPLATE_CACHE_SIZE = 1024


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_importance: float = 0.6,
) -> DataFrame:
    """Add each page's main ``text``, one line per block, and its length ``n_chars``.

    Subtrees below ``min_importance`` times the importance of the page's body text are removed, as are
    scripts, link lists and paragraphs found on nearly all pages of the host. A subtree marked up as a
    menu, ad, form or comment is down-weighted unless it contains the body text.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty HTML yields an empty string, and long or malformed pages are parsed in full. A page without
    a host is treated as its own site. Duplicate pages within a host are counted once and get the same text.
    Headline ties are broken by document order. Empty input yields empty output. The two output columns
    overwrite input columns of the same names.
    """
    site_id = F.xxhash64(F.coalesce(urls.host(url_column), coalesce_text(html_column)))
    packed = pack_columns(pages, site=site_id)
    markup = coalesce_text(F.col("row")[html_column])
    templates = _build_templates(
        packed.select(F.xxhash64("site", markup), "site", markup)
    )

    def prune_pages(
        serialized_pages: pa.Array, template_ids: pa.Array, node_lists: pa.Array
    ) -> pa.Array:
        texts, tree_cache = [], {}
        for serialized, template_id, nodes in zip(
            serialized_pages, template_ids.to_pylist(), node_lists
        ):
            if template_id not in tree_cache:
                tree_cache[template_id] = {
                    node.pop("node"): StyleNode(**node) for node in nodes.as_py() or ()
                }
            texts.append(
                extract_page_text(
                    Page.from_bytes(serialized.as_py()),
                    tree_cache[template_id],
                    min_importance,
                )
            )
            if len(tree_cache) > TEMPLATE_CACHE_SIZE:
                tree_cache.clear()
        return pa.array(texts, pa.string())

    parse_udf = F.arrow_udf(_parse_pages, "struct<template:bigint, outline:binary>")
    parsed = packed.select("row", F.inline(F.array(parse_udf(markup, "site"))))
    text = F.arrow_udf(prune_pages, "string")("outline", "template", "nodes")
    extracted = skew_aware_join(parsed, templates, ["template"], how="left").withColumn(
        "text", with_pushdown_barrier(text)
    )
    return unpack_columns(
        extracted, {"text": "text", "n_chars": F.length("text").cast("long")}
    )


def _build_templates(pages: DataFrame) -> DataFrame:
    """Return one row per ``template`` with its page ``count`` and the importance scores of its ``nodes``."""
    schema = "page bigint, site bigint, template bigint, node array<bigint>, feature array<bigint>, size array<int>"
    page_features = flat_map_rows(pages, _extract_node_features, schema)
    first_values = [F.first(name).alias(name) for name in page_features.columns[1:]]
    with Scratch(pages.sparkSession) as scratch:
        unique_pages = scratch.store(
            page_features.groupBy("page").agg(
                F.count("*").alias("copies"), *first_values
            )
        )
        features = unique_pages.select(
            "site",
            "template",
            "copies",
            F.inline(F.arrays_zip("node", "feature", "size")),
        )
        style_tree = scratch.store(
            _build_style_tree(
                features, scratch.store(unique_pages.groupBy("site").count())
            )
        )
        template_nodes = (
            features.filter("size = 0")
            .groupBy("template", "node")
            .agg(F.sum("copies").alias("pages"))
        )
        importance = F.struct("node", "content", "presentation", "stock")
        return keep(
            skew_aware_join(template_nodes, style_tree, ["node"], ["template"])
            .groupBy("template")
            .agg(
                F.max("pages").alias("count"), F.collect_list(importance).alias("nodes")
            )
        )


def _parse_pages(sources: pa.Array, sites: pa.Array) -> pa.Array:
    pages = (
        Page.parse(source.as_py(), site.as_py()) for source, site in zip(sources, sites)
    )
    result_type = pa.struct({"template": pa.int64(), "outline": pa.binary()})
    return pa.array([(page.template, page.to_bytes()) for page in pages], result_type)


def _extract_node_features(key: int, site: int, source: str) -> Iterator[tuple]:
    """Yield a page's per-node features: a hash of each block's text without digits, and a layout hash with size 0.

    Blocks with digits also emit a hash of their exact text, with a null size, as boilerplate requires an exact match.
    """
    page = Page.parse(source, site)
    layouts = Counter({element.node: 0 for element in page.elements})
    for node, parent in {
        element.node: element.parent.node for element in page.elements[1:]
    }.items():
        layouts[parent] ^= node
    features = {(node, layout, 0) for node, layout in layouts.items()}
    for element, text in page.blocks:
        normalized = text.encode().translate(None, b"0123456789")
        features.add((element.node, hash_text_feature(normalized), len(normalized) + 1))
        if normalized != text.encode():
            features.add((element.node, hash_text_feature(text.encode()), None))
    yield key, site, page.template, *zip(*features)


def _build_style_tree(features: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute importance scores from 0 to 1 for every node that appears on multiple pages of a site.

    ``presentation`` is the entropy of the node's layouts. ``content`` is one minus the size-weighted mean
    entropy of its texts across the site's pages. Both entropies are normalized by their maximum.
    ``stock`` lists the hashes of texts found on nearly all pages, so it is bounded by roughly one page of blocks.
    """
    # Most features occur on only one page, so pre-aggregate those before joining on site.
    feature_counts = (
        features.groupBy("site", "node", "feature", "size")
        .agg(F.count("*").alias("seen"))
        .selectExpr(
            "*", "size <=> 0 AS is_layout", "if(seen > 1, feature, 0) AS shared"
        )
        .groupBy("site", "node", "seen", "is_layout", "shared")
        .agg(F.expr("sum(seen) AS uses"), F.expr("sum(size * seen) AS bytes"))
    )
    is_boilerplate = f"NOT is_layout AND seen >= {BOILERPLATE_PAGE_RATIO} * (count + {PRIOR_PAGE_COUNT})"
    node_stats = (
        skew_aware_join(feature_counts, sites, ["site"], ["node"])
        .groupBy("node", "count")
        .agg(
            F.expr("sum(uses) FILTER (WHERE is_layout) AS pages"),
            F.expr("sum(uses * ln(seen)) FILTER (WHERE is_layout) AS sameness"),
            F.expr("try_divide(sum(bytes * ln(seen)), sum(bytes)) AS spread"),
            F.expr(f"collect_list(shared) FILTER (WHERE {is_boilerplate}) AS stock"),
        )
    )
    return node_stats.filter("pages > 1").selectExpr(
        "node",
        "pages AS count",
        f"round(1 - coalesce(spread, 0) / ln(count + {PRIOR_PAGE_COUNT}), 6) AS content",
        "round(1 - sameness / (pages * ln(pages)), 6) AS presentation",
        "stock",
    )
