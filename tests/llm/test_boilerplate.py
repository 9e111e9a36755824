"""Test site boilerplate removal against a pure Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm.boilerplate import (
    drop_site_boilerplate,
    extract_host,
    extract_visible_text,
)
from orderlake.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    has_clashing_columns,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST


def brute_force(pages, max_ratio, min_pages):
    valid_pages = [
        (host, text) for host, text in pages if host is not None and text is not None
    ]
    page_counts = Counter(host for host, _ in valid_pages)
    keys_per_page = (
        {(host, line.strip(" \t\r")) for line in text.split("\n")}
        for host, text in valid_pages
    )
    line_counts = Counter(key for keys in keys_per_page for key in keys if key[1])
    boilerplate_keys = {
        key
        for key, count in line_counts.items()
        if count >= min_pages and count / page_counts[key[0]] > max_ratio
    }
    for host, text in pages:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if (host, line.strip(" \t\r")) not in boilerplate_keys
        ]
        yield host, None if text is None else "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST])
def test_drops_lines_by_per_host_frequency(spark, session):
    rng = random.Random(1)
    pages = [
        ("big", f"Menu\n\nstory {n}\nad {rng.randrange(5)}\n Menu\r\nImprint")
        for n in range(12_000)
    ]
    pages += [
        ("edge", f"story {n}\n" + "at the ratio\n" * (n < 4) + "above it" * (n < 5))
        for n in range(20)
    ]
    pages += (
        [("small", "Menu\nMenu\nMenu")] * 2
        + [(None, "Menu")] * 5
        + [("copies", "all of it")] * 3
    )
    pages += [("big", text) for text in EDGE_CASE_TEXTS] + [
        ("big", "Menu\nown\n" * 50_000)
    ]
    pages_df = with_clashing_columns(make_df(spark, "host string, text string", pages))
    with with_settings(spark, session):
        rows = drop_site_boilerplate(pages_df, max_ratio=0.2).collect()
    actual = Counter((row.host, row.text, row.n_lines, row.n_dropped) for row in rows)
    assert actual == Counter(brute_force(pages, 0.2, 3))
    assert has_clashing_columns(rows)


def test_extract_host(spark):
    hosts = {
        "https://WWW.Example.org:8080/a?b=//c": "example.org",
        "http://name@blog.example.org#top": "blog.example.org",
        "no address": None,
        None: None,
    }
    assert (
        dict(
            make_df(spark, "url string", zip(hosts))
            .select("url", extract_host(F.col("url")))
            .collect()
        )
        == hosts
    )


def test_extract_visible_text(spark):
    texts = {
        '<title>T</title><SCRIPT>a="</p>"</script><!-- <p>x -->': "T",
        "<p>One <b>bold</b> word<br> Two</p>": "One bold word\nTwo",
        "1 < 2 &amp;lt; &copy;<style>never closed": "1 < 2 &lt; ©",
        "": "",
        None: None,
    }
    assert (
        dict(
            make_df(spark, "html string", zip(texts))
            .select("html", extract_visible_text(F.col("html")))
            .collect()
        )
        == texts
    )
