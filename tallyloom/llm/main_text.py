"""Main text extraction from web pages by removing each site's template.

Each page is parsed into blocks tagged with a hash of their element subtree. The hashes are counted per host, and
subtrees that recur on many of a host's pages are removed. Every descendant of a recurring subtree also recurs, so only
the innermost subtrees need to be counted. Boilerplate that varies between pages, such as adverts and comments, cannot
be detected by frequency and is identified by its markup instead.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import AliasedInput, materialize_and_release
from tallyloom.llm.page_blocks import extract_blocks
from tallyloom.llm.workers import map_texts
from tallyloom.operators.joins import null_safe_join

_BLOCKS_TYPE = pa.list_(pa.struct({"subtree": pa.int64(), "text": pa.string()}))


def extract_host(url: Column) -> Column:
    """Return the lower-case host without user info or port, or null if the URL has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array([extract_blocks(html) for html in pages.to_pylist()], _BLOCKS_TYPE)


def _find_template_subtrees(
    page_hashes: DataFrame, min_pages: int, min_share: float, many_pages: int
) -> DataFrame:
    """Collect the template subtrees per host and ``layout``, which bounds each array by the size of one page."""
    pages = page_hashes.filter("host IS NOT NULL")
    host_totals = pages.groupBy("host").agg(F.count_distinct("story").alias("total"))
    subtrees = pages.select("host", "story", F.explode("subtrees").alias("subtree"))
    counts = subtrees.groupBy("host", "subtree").agg(
        F.count_distinct("story").alias("count")
    )
    frequent = null_safe_join(
        counts.filter(F.col("count") >= min_pages), host_totals, ["host"]
    )
    recurring = frequent.filter(
        (F.col("count") >= min_share * F.col("total")) | (F.col("count") >= many_pages)
    )
    layout_subtrees = pages.select(
        "host", "layout", F.explode("subtrees").alias("subtree")
    )
    matched = layout_subtrees.join(
        materialize_and_release(recurring.select("host", "subtree")),
        ["host", "subtree"],
    )
    return matched.groupBy("host", "layout").agg(
        F.collect_set("subtree").alias("template")
    )


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = 4,
    min_share: float = 0.6,
    many_pages: int = 100,
) -> DataFrame:
    """Replace the HTML column with the article ``text``, its ``n_chars``, and the ``n_template_blocks`` removed.

    A subtree is part of the template if it appears on at least ``min_pages`` of a host's pages, and those pages either
    make up ``min_share`` of the host or number at least ``many_pages``, as in one section or language of a large site.
    Pages with identical text count once, so duplicate rows and recrawled pages are not mistaken for a template.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.

    Null or empty HTML gives empty text. A page whose URL is null or has no host has no template. Other columns pass
    through, and empty input gives empty output. The text is written to disk only once, in a shuffle by host and layout
    that reduces skew from large hosts. This requires parsing the input twice, so it should be a scan of materialized
    data.
    """
    if min(min_pages, many_pages) < 2 or not 0 < min_share <= 1:
        raise ValueError(
            "min_pages and many_pages must be at least 2, and min_share above 0 and at most 1"
        )
    aliased = AliasedInput(pages)
    blocks = map_texts(
        pages.sparkSession,
        aliased.text(html),
        _parse_pages,
        "array<struct<subtree:bigint, text:string>>",
    )
    with_blocks = aliased.rows.withColumns(
        {"host": extract_host(aliased.text(url)), "blocks": blocks}
    )
    hash_columns = {
        "story": F.xxhash64("blocks.text"),
        "layout": F.xxhash64("blocks.subtree"),
    }
    parsed = with_blocks.drop(aliased.private(html)).withColumns(hash_columns)
    page_hashes = materialize_and_release(
        parsed.select("host", *hash_columns, F.col("blocks.subtree").alias("subtrees"))
    )

    def is_content(block: Column) -> Column:
        return ~F.coalesce(F.array_contains("template", block["subtree"]), F.lit(False))

    # Avoid a broadcast join: there can be one template per page, even when repeated hashes compress to small files.
    templates = materialize_and_release(
        _find_template_subtrees(page_hashes, min_pages, min_share, many_pages)
    ).hint("shuffle_hash")
    extracted = (
        parsed.join(templates, ["host", "layout"], "left")
        .withColumn("own", F.filter("blocks", is_content))
        .withColumns(
            {
                "text": F.concat_ws("\n\n", "own.text"),
                "n_template_blocks": F.size("blocks") - F.size("own"),
            }
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
    return aliased.restore(
        extracted, "text", "n_chars", "n_template_blocks", without=html
    )
