"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_table, random_text
from tillhouse.llm import main_text, queries
from tillhouse.llm.main_text import ExtractionConfig, extract_main_text
from tillhouse.llm.page_blocks import FURNITURE, parse_blocks
from tillhouse.llm.suffix_array import find_shared_substrings, build_suffix_array

MARKUP_FRAGMENTS = '< > </ <! <![ <? &# & " <p> <td> <tr> </p> <h1> <main> <b>'.split()


def make_pages(spark, rows):
    """Build a pages DataFrame from (page_id, url, html) tuples."""
    urls = pa.array([url for _, url, _ in rows], pa.string())
    df = make_documents(
        spark, [(page_id, page) for page_id, _, page in rows], "page_id", url=urls
    )
    return df.withColumnRenamed("text", "html")


def extract_texts(spark, rows, config=ExtractionConfig()):
    return dict(
        collect_tuples(
            extract_main_text(make_pages(spark, rows), config), "page_id", "text"
        )
    )


def make_plain_page(host, page_number, paragraphs):
    """Build a page with per-host boilerplate and no semantic markup."""
    menu = "".join(
        f"<div>{word}</div>" for word in random_text(f"menu {host}", 5).split()
    )
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"{menu}{body}<div>{random_text(f'terms {host}', 12)} {page_number} {random_text(f'more {host}', 9)}</div>"


@pytest.mark.parametrize("depth", [1, 3, 8, 500])
def test_suffix_array_and_shared_substrings_match_brute_force(depth):
    tokens = np.random.default_rng(0).integers(0, 2, 400)
    pages = np.arange(400) // 40
    tokens[39::40] = 2 + np.arange(10)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(400)]
    assert [
        prefixes[start] for start in build_suffix_array(tokens, depth)[0]
    ] == sorted(prefixes)
    pages_by_prefix = defaultdict(set)
    for prefix, page in zip(prefixes, pages):
        pages_by_prefix[prefix].add(page)
    actual = {
        prefixes[start]: count
        for start, count in zip(*find_shared_substrings(tokens, pages, depth))
    }
    assert actual == {
        prefix: len(page_ids)
        for prefix, page_ids in pages_by_prefix.items()
        if len(page_ids) > 1
    }


@pytest.mark.parametrize(
    "page, kept",
    [
        (
            "<title>t</title><script>x='</p>'</script><style>p {}</style>a<!-- no -->",
            ["a"],
        ),
        ("<p>a &amp;\n <b>b</b>c<br>d&nbsp;&#233;", ["a & bc", "d é"]),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><footer>tags</footer>",
            ["Title"],
        ),
        (
            "<p class=ad><b>buy<p>story<ul><li class=promo>now<li>item</ul>",
            ["story", "item"],
        ),
        (
            "<form><main>text<form>sign up</form></main></form><aside>more</aside>",
            ["text"],
        ),
        (
            "<div class=has-sidebar>text<section id=comments><article>first!</article></section>",
            ["text"],
        ),
        (
            "<p>a <span class=ad>buy</span> b<p hidden>c<p><a href=/>Home</a> | <a href=/x>About</a>",
            ["a b"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<![odd]></div></p>1 < 2 <i", ["1 < 2"]),
    ],
)
def test_parse_blocks_separates_content_from_boilerplate(page, kept):
    assert [
        block.text for block in parse_blocks(page) if block.kind != FURNITURE
    ] == kept


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text(max_size=3) | st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_removes_boilerplate_by_repetition_alone_for_small_and_sharded_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "_SHARD_BYTES", 1000)
    hosts = ["two"] * 2 + ["ten"] * 10 + ["large"] * 500
    articles = {
        i: [random_text(f"{i} {size}", size) for size in (2, 30, 7)]
        for i in range(len(hosts))
    }
    rows = [
        (
            i,
            f"https://{host.upper() if i % 2 else host}:80/",
            make_plain_page(host, i, articles[i]),
        )
        for i, host in enumerate(hosts)
    ]
    assert extract_texts(spark, rows, ExtractionConfig(use_markup=False)) == {
        page_id: "\n".join(blocks) for page_id, blocks in articles.items()
    }


def test_duplicate_pages_do_not_affect_extracted_text(spark, monkeypatch):
    monkeypatch.setattr(main_text, "_SHARD_BYTES", 1000)
    seeds = [*range(12), *[0] * 3000]
    rows = [
        (
            page_id,
            "//host/",
            f"<!-- {page_id} -->{make_plain_page('host', seed, [random_text(seed, 30)])}",
        )
        for page_id, seed in enumerate(seeds)
    ]
    assert extract_texts(spark, rows) == {
        page_id: random_text(seed, 30) for page_id, seed in enumerate(seeds)
    }


@pytest.mark.parametrize("shard_bytes, copies", [(1 << 30, 0), (1000, 0), (1000, 3000)])
def test_boilerplate_threshold_is_inclusive_and_counts_distinct_pages(
    spark, monkeypatch, shard_bytes, copies
):
    monkeypatch.setattr(main_text, "_SHARD_BYTES", shard_bytes)
    boilerplate = random_text("plea", 12)
    quote = random_text("quote", 12)
    shared_blocks = [[quote]] * 59 + [[boilerplate]] * 60 + [[]] * 81
    articles = [
        [f"{random_text(i, 30)} end{i}", *shared_blocks[i]]
        for i in [*range(200), *[0] * copies]
    ]
    rows = [
        (page_id, "//host/", f"<p>{'<p>'.join(blocks)}")
        for page_id, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == {
        page_id: "\n".join(block for block in blocks if block != boilerplate)
        for page_id, blocks in enumerate(articles)
    }


def test_keeps_quotes_and_duplicates_but_removes_text_common_to_all_articles(spark):
    boilerplate = random_text("plea", 12)
    quote = random_text("quote", 20)
    articles = {
        i: [random_text(i // 2, 40), *[quote] * (i < 10), f"end{i}"] for i in range(20)
    }
    rows = [
        (i, "//host/", f"<article><p>{'<p>'.join(blocks)} {boilerplate}</article>")
        for i, blocks in articles.items()
    ]
    assert extract_texts(spark, rows) == {
        i: "\n".join(blocks) for i, blocks in articles.items()
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{teaser}</div><div><div><h1>{title}</h1></div><p>{body}</p></div><div><div>{remark}</div></div>",
        "<div class=sidebar-left><div id=main><header>{teaser}</header>"
        "<div class=post><h1>{title}</h1>{body}</div>{remark}",
        "<main><header><h1>{title}</h1></header><p>{body}<aside><h1>{teaser}</h1></aside></main><p>{remark}",
        "<div><h1>{title}</h1><p>{body}</div><div><div class=post>{teaser}</div><div class=entry>{remark}</div></div>",
        "<p>{teaser}<h1>{title}</h1><div class=article-body>{body}</div><p>{remark}",
        "<table><tr><td>{teaser}<td><h1>{title}</h1><div>{body}</div><tr><td>{remark}</table>",
    ],
)
def test_removes_unique_text_outside_title_section(spark, layout):
    parts = {
        name: random_text(name, size)
        for name, size in {"teaser": 15, "title": 4, "body": 60, "remark": 25}.items()
    }
    assert extract_texts(spark, [(1, "//host/", layout.format(**parts))]) == {
        1: "{title}\n{body}".format(**parts)
    }


def test_preserves_article_spanning_multiple_containers(spark):
    layouts = [
        "<div><h1>{title}</h1><p>{body}</p></div><div><p>{rest}</p></div>",
        "<div><h1>{title}</h1>{body}</div><div class=more>{rest}</div>",
        "<div><div><h1>{title}</h1><p>{body}</div></div><div class=ad>{other}</div><section><ul><li>{rest}",
        "<div class=content><h1>{title}</h1><p>{body}</div><div class=content><p>{rest}<p><a href=/>{other}</a>",
        "<div class=post><h1>{title}</h1><p>{body}</div><div class=post-body><p>{rest}</div><article><p>{other}",
        "<table><tr><td><h1>{title}</h1>{body}<tr><td>{rest}</table>",
    ]
    parts = {
        name: random_text(name, size)
        for name, size in {"title": 4, "body": 60, "rest": 40, "other": 10}.items()
    }
    rows = [
        (page_id, f"//host{page_id}/", layout.format(**parts))
        for page_id, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, rows) == dict.fromkeys(
        range(len(rows)), "{title}\n{body}\n{rest}".format(**parts)
    )


def test_preserves_text_when_host_has_only_near_duplicates(spark):
    articles = {
        page_id: f"{random_text('story', 300)} {page_id}" for page_id in range(12)
    }
    assert (
        extract_texts(
            spark,
            [
                (page_id, "//host/", f"<article>{text}</article>")
                for page_id, text in articles.items()
            ],
        )
        == articles
    )


def test_extracts_sample_articles_and_parses_html_once(spark, sample_folder):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(sample_folder, "pages", "page_id", "url", "html")
    result = queries.main_texts(spark, sample_folder)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        collect_tuples(result, "page_id", "url", "text", "n_chars"), expected
    )
    assert get_final_plan(result).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []],
    ids=["odd rows", "no text", "no rows"],
)
def test_handles_edge_case_pages(spark, rows):
    pages = [
        (page_id, None if i % 2 else "", text) for i, (page_id, text) in enumerate(rows)
    ]
    expected = [
        (page_id, url, " ".join((text or "").split()), 0)
        for page_id, url, text in pages
    ]
    assert_same_rows(
        collect_tuples(extract_main_text(make_pages(spark, pages))), expected
    )
