"""Boilerplate removal: drop lines that repeat across a site's pages, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import wrap_rows, unwrap_rows
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize

# The HTML elements that start or end a line.
_BLOCK_ELEMENTS = "p|li|br|div|ul|ol|h[1-6]|title|nav|article|section|aside|header|footer|main|table|tr|td|th|dd|dt|hr|pre|blockquote"
_HIDDEN_CONTENT = r"(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
# HTML entities that are common in prose. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
    "amp": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercased host without a leading `www.`, or null if the URL has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per block and no blank lines. Nulls are preserved."""
    text = F.regexp_replace(
        html, rf"(?is)<(?:{_HIDDEN_CONTENT}|/?(?:{_BLOCK_ELEMENTS})\b[^<>]*>)", "\n"
    )
    text = F.regexp_replace(text, "<[/!a-zA-Z][^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(f"&{entity};"), F.lit(character))
    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), _trim_line), ""), "\n"
    )


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Remove lines from `pages` (`host`, `text`) that appear on more than `max_ratio` of the host's pages.

    The default ratio is low because sites rotate their menus, adverts and footers. Lines are trimmed before
    comparison and counted once per page. Lines on fewer than `min_pages` pages are always kept, so that small
    sites do not lose all their content. Adds or replaces `n_lines` (the original line count) and `n_dropped`.

    Blank lines are kept, and pages with a null host pass through unchanged. A null text stays null, has zero
    lines and is excluded from page counts. Duplicate rows count as separate pages.
    """
    pages_with_id = wrap_rows(pages, page=F.monotonically_increasing_id())
    staged = materialize(pages_with_id).withColumns(
        {"host": F.col("row.host"), "lines": F.split("row.text", "\n")}
    )
    valid_pages = staged.filter(F.isnotnull("host") & F.isnotnull("row.text"))
    lines = valid_pages.select(
        "page", "host", F.posexplode("lines").alias("position", "line")
    )
    lines = (
        lines.withColumn("line", _trim_line(F.col("line")))
        .filter("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )

    # All lines of a page are in the same task, so deduplicate them per page before the shuffle.
    distinct_hashes = F.array_distinct(
        F.transform("lines", lambda line: F.xxhash64(_trim_line(line)))
    )
    line_counts = (
        valid_pages.select("host", F.explode(distinct_hashes).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    frequent_lines = materialize(line_counts.filter(F.col("count") >= min_pages))
    host_totals = materialize(
        valid_pages.groupBy("host").agg(F.count("*").alias("total"))
    )
    line_stats = skew_safe_join(
        frequent_lines, host_totals, ["host"], "inner", ["line"]
    )
    boilerplate = materialize(
        line_stats.filter(F.col("count") / F.col("total") > max_ratio).drop("total")
    )

    matched_lines = skew_safe_join(
        lines,
        boilerplate,
        ["host", "line"],
        "left_semi",
        ["page"],
        key_counts=boilerplate,
    )
    dropped_positions = matched_lines.groupBy("page").agg(
        F.collect_list("position").alias("dropped")
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    cleaned = staged.select("row", "page").join(dropped_positions, "page", "left")
    cleaned = cleaned.withColumn("lines", F.split("row.text", "\n")).select(
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )
    return unwrap_rows(cleaned, "n_lines", "n_dropped")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))
