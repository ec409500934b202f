"""Test suffix arrays against a naive sort, and main-text extraction on synthetic sites."""

from collections import Counter
from html import escape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from platebook.llm import main_text
from platebook.llm.html_blocks import parse_html_blocks
from platebook.llm.main_text import BoilerplateRules, extract_main_text
from platebook.llm.suffix_array import find_shared_runs, build_suffix_array
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, rows

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def to_html_paragraphs(texts):
    return "".join(f"<p>{escape(text)}</p>" for text in texts)


def extract_texts(spark, pages, rules=BoilerplateRules()):
    df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [text for _, text in rows(extract_main_text(df, rules), "page_id", "text")]


@given(st.lists(st.integers(0, 2)))
def test_suffix_array_matches_naive_sort(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, int)).tolist() == expected


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=6), st.integers(1, 3))
def test_shared_runs_count_each_stream_once(streams, min_streams):
    stream_counts = Counter(
        run for stream in streams for run in {stream[i : i + 3] for i in range(12)}
    )
    expected = [
        (run, n)
        for run, n in sorted(stream_counts.items())
        if len(run) == 3 and n >= min_streams
    ]
    concatenated = "".join(streams)
    stream_ids = np.repeat(np.arange(len(streams)), list(map(len, streams)))
    shared_runs = find_shared_runs(
        np.frombuffer(concatenated.encode(), np.uint8), stream_ids, 3, min_streams
    )
    assert [
        (concatenated[start : start + 3], n) for start, n in zip(*shared_runs)
    ] == expected


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n&amp;&nbsp; &#x41;<br>b<p>c", ["a bold & A b", "c"]),
        ('<script>x="</p>"</SCRIPT>a<!-- <p> -->b<style>p{}', ["ab"]),
        ("<title>t</title><a href='>' title=\">\">1 < 2</a> &lt;p&gt;", ["1 < 2 <p>"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<span class='ad'>x</span><svg/>b<div hidden>x</div><p>cut <b",
            ["ab", "cut"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse_html_blocks(html)] == blocks


@pytest.mark.parametrize("rules", [BoilerplateRules(), BoilerplateRules(batch_pages=1)])
def test_removes_repeated_boilerplate_without_markup_hints(spark, rules):
    pages, articles = [], []
    for host, num_pages in (("hot", 90), ("small", 4), ("flat", 3)):
        for page in range(num_pages):
            article = [prose((host, page, part), 40) for part in range(3)]
            if host == "hot" and page % 3 == 0:
                article.insert(1, prose("often quoted", 20))
            body = to_html_paragraphs(article)
            if host != "flat":
                body = (
                    f"<div>{body}<div class='k'>{prose((host, 'plea'), 12)}</div></div>"
                )
            header = "".join(
                f"<div>{word}</div>" for word in prose((host, "menu"), 5).split()
            )
            footer = f"<div>{prose((host, 'legal'), 150)} Served in {page} ms</div>"
            url = f"https://{'WWW.' * (page % 2)}{host}.example/{page}"
            pages.append((url, header + body + footer))
            articles.append("\n\n".join(article))
    assert extract_texts(spark, pages + pages[:2], rules) == articles + articles[:2]


def test_page_share_is_exact_when_host_is_split_across_batches(spark):
    frequent = prose("frequent", 10)
    rare = prose("rare", 10)
    page_paragraphs = [
        [prose(i, 30), *[frequent] * (i < 20), *[rare] * (i > 80)] for i in range(100)
    ]
    pages = [
        ("//hot.example/", to_html_paragraphs(paragraphs))
        for paragraphs in page_paragraphs
    ]
    expected = [
        "\n\n".join(text for text in paragraphs if text != frequent)
        for paragraphs in page_paragraphs
    ]
    assert (
        extract_texts(spark, pages, BoilerplateRules(page_share=0.2, batch_pages=11))
        == expected
    )


def test_removes_section_specific_notice_from_large_host(spark):
    notice = prose("notice", 10)
    rare = prose("rare", 10)
    page_paragraphs = [[prose(i, 12), *[notice] * (i < 100)] for i in range(24_000)]
    for paragraphs in page_paragraphs[-99:]:
        paragraphs.append(rare)
    pages = [
        ("//hot.example/", to_html_paragraphs(paragraphs))
        for paragraphs in page_paragraphs
    ]
    expected = [
        "\n\n".join(text for text in paragraphs if text != notice)
        for paragraphs in page_paragraphs
    ]
    assert extract_texts(spark, pages) == expected


def test_counts_runs_across_single_page_batches_with_bounded_intermediate_rows(
    spark, monkeypatch
):
    intermediate_dfs = []
    original_map_batches = main_text.map_batches

    def spy_map_batches(*args):
        intermediate_dfs.append(original_map_batches(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(main_text, "map_batches", spy_map_batches)
    notice = prose("notice", 10)
    rare = prose("rare", 10)
    page_paragraphs = [
        [prose(i, 300), *[notice] * (i < 20), *[rare] * (i > 80)] for i in range(100)
    ]
    pages = [
        ("//hot.example/", to_html_paragraphs(paragraphs))
        for paragraphs in page_paragraphs
    ]
    expected = [
        "\n\n".join(text for text in paragraphs if text != notice)
        for paragraphs in page_paragraphs
    ]
    assert (
        extract_texts(spark, pages, BoilerplateRules(page_share=0.2, batch_pages=1))
        == expected
    )
    assert intermediate_dfs[0].count() <= 10 * len(pages)


def test_uses_markup_hints_when_repetition_is_inconclusive(spark):
    story = prose("story", 50)
    other_story = prose("other", 50)

    def render_page(seed, text):
        return f"""<header>{prose(seed, 9)}</header><nav><a href=/>Home</a></nav>
            <div class="has-sidebar"><article><header><h1>Title</h1>By {seed}</header>
            <p>{text}<div class="ad-slot">{prose(-seed, 9)}</div><ul><li>A point</ul>
            <section id=comments><article><p>{prose((seed, 0), 90)}</article></section>
            </article><aside>{prose((seed, 1), 70)}</aside><form>Mail</form></div>"""

    sites = [
        ("alone", story),
        ("reprints", story),
        ("reprints", story),
        ("reprints", other_story),
    ]
    pages = [
        (f"//{host}.example/", render_page(i, text))
        for i, (host, text) in enumerate(sites, 1)
    ]
    assert extract_texts(spark, pages) == [
        f"Title\n\n{text}\n\nA point" for _, text in sites
    ]


def test_handles_edge_case_pages(spark):
    long_text = prose("long", 200_000)
    pages = [
        (None, None, "<p>𝒳"),
        (1, "", None),
        (2, "no url", ""),
        (4, "//a", f"<p>{long_text}"),
    ]
    pages += [(3, "http://b/", "<nav>menu</nav>")] * 2
    df = with_conflicting_columns(make_df(spark, pages, SCHEMA), "text host group")
    assert rows(extract_main_text(df), "page_id", "url", "text", "n_chars") == [
        (None, None, "𝒳", 1),
        (1, "", "", 0),
        (2, "no url", "", 0),
        *[(3, "http://b/", "", 0)] * 2,
        (4, "//a", long_text, len(long_text)),
    ]
    assert rows(extract_main_text(df.limit(0))) == []


@pytest.mark.parametrize(
    "html",
    [
        '<form id="all"><nav>Home</nav><article><p>Story</p></article><footer>End</footer></form>',
        "<form><p>Search</p></form><article><p>Story</p><form><p>Reply</p></form></article>",
        '<article class="post category-social tag-ads"><p>Story</p></article>',
        '<article><p>Story</p></article><article class="comment tag-news"><p>Hi</p></article>',
        '<div class="category-menu">Sport</div><article><p>Story</p></article>',
    ],
)
def test_page_wide_form_or_topic_class_does_not_mark_article_as_boilerplate(html):
    assert [
        block.text for block in parse_html_blocks(html) if not block.is_furniture
    ] == ["Story"]
