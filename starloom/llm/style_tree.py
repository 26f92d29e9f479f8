"""Extract the main text of web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
DOM trees of each host's pages are merged by path, and each node is scored by the entropy of its
layout and text. Nodes that barely change across pages are boilerplate, while nodes that vary are
content. Branches with low importance are pruned from each page.

The style tree is built with Spark aggregations. A site's pages share a small number of layouts,
so ``pruning`` runs once per distinct layout.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import parse_arrow_struct, make_text_udf
from starloom.llm.distribution import salted_join
from starloom.llm.page_tree import PAGE_TREE_SCHEMA, LayoutNode, PageTree
from starloom.llm.pruning import select_content_nodes
from starloom.session import stage

# Prune a container in the article if its importance is below this fraction of the main node's.
THRESHOLD = 0.25


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row of ``(page_id, url, html)``.

    The text contains the retained blocks in page order, one per line, with character references
    decoded and whitespace collapsed to single spaces. A branch exactly at the threshold is kept.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A
    page whose URL is null or has no host is treated as its own site. Duplicate rows and rows with
    a null ID are preserved. Pages are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    parsed_df = stage(parse_pages(pages), compression="zstd")
    pruned_layouts_df = stage(
        _prune_layouts(parsed_df, site_style_tree(parsed_df), threshold)
    )
    lines_sql = "transform(filter(blocks, block -> array_contains(kept, block.node)), b -> b.text)"
    return (
        salted_join(
            parsed_df, parsed_df["layout"], parsed_df["page_id"], pruned_layouts_df
        )
        .select(
            "page_id", "url", *alias_columns(text=rf"array_join({lines_sql}, '\n')")
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and return ``page_id``, ``url`` and the ``PAGE_TREE_SCHEMA`` fields."""
    row_type = parse_arrow_struct(PAGE_TREE_SCHEMA)

    def parse_batch(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        trees = map(PageTree, htmls.fill_null("").to_pylist(), sites.to_pylist())
        return pa.array([tree.as_row() for tree in trees], row_type)

    host = F.lower(
        F.regexp_extract("url", r"^\s*(?:[\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    site = F.coalesce(F.nullif(host, F.lit("")), F.hex(F.xxhash64("page_id", "html")))
    tree = make_text_udf(parse_batch, PAGE_TREE_SCHEMA)("html", site)
    return pages.select("page_id", "url", tree.alias("tree")).select(
        "page_id", "url", "tree.*"
    )


def site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Aggregate parsed pages into one row per node of each site.

    ``presentation`` is the entropy of the node's child sequences, and ``content`` is the entropy
    of its own text. Both use the page count as the log base, so they range from 0 (identical on
    all pages) to 1 (different on every page). ``content`` is smoothed towards 1 for nodes that
    appear on few pages.
    """
    size_cols = ("chars", "link_chars", "items")
    unpivoted_df = parsed_df.select(F.inline("nodes")).selectExpr(
        "node",
        *size_cols,
        "stack(2, false, style, true, content) AS (is_text, variant)",
    )
    variants_df = (
        unpivoted_df.where("variant IS NOT NULL")
        .groupBy("node", "is_text", "variant")
        .agg(
            *alias_columns(n="count(*)", **{name: f"sum({name})" for name in size_cols})
        )
    )

    def sum_sql(expr: str, condition: str = "is_text") -> str:
        return f"sum({expr}) FILTER (WHERE {condition})"

    def entropy_sql(condition: str) -> str:
        n_pages = sum_sql("n", condition)
        return f"zeroifnull(1 - try_divide({sum_sql('n * ln(n)', condition)}, {n_pages} * ln({n_pages})))"

    return variants_df.groupBy("node").agg(
        *alias_columns(
            pages=sum_sql("n", "NOT is_text"),
            presentation=entropy_sql("NOT is_text"),
            content=f"zeroifnull((1 + ({sum_sql('n')} - 1) * {entropy_sql('is_text')}) / {sum_sql('n')})",
            mean_chars=f"zeroifnull({sum_sql('chars')} / {sum_sql('n')})",
            mean_items=f"ifnull({sum_sql('items')} / {sum_sql('n')}, 1)",
            link_share=f"zeroifnull({sum_sql('link_chars')} / {sum_sql('chars')})",
        )
    )


def _prune_layouts(
    parsed_df: DataFrame, tree_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each distinct layout (``key``), its page count (``key_rows``) and its ``kept`` nodes.

    A layout contains only a single page's nodes, so group size is independent of site size.
    """

    def prune_batch(layouts: pa.Array) -> pa.Array:
        content_nodes = [
            select_content_nodes(layout.as_py(), threshold) for layout in layouts
        ]
        return pa.array(content_nodes, pa.list_(pa.int64()))

    layouts_df = (
        parsed_df.select("layout", F.inline("nodes"))
        .groupBy("layout", *LayoutNode._fields)
        .count()
    )
    node_stats_df = stage(
        tree_df.withColumnRenamed("node", "key").withColumn("key_rows", F.col("pages"))
    )
    nodes_df = salted_join(
        layouts_df, layouts_df["node"], layouts_df["layout"], node_stats_df
    )
    layout_nodes = F.collect_list(
        F.struct(*nodes_df.drop("layout", "count", "key_rows").columns)
    )
    return nodes_df.groupBy(F.col("layout").alias("key")).agg(
        *alias_columns(
            key_rows="max(count)",
            kept=F.arrow_udf(prune_batch, "array<bigint>")(layout_nodes),
        )
    )
