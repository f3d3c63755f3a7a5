"""Tests for main text extraction. All pages, notices and comments are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.main_text import extract_main_text
from tallyloom.llm.page_blocks import extract_blocks
from tallyloom.llm.queries import html_extraction
from tallyloom.llm.tables import PAGES
from tallyloom.session import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.execution import recorded_writes

STORY = prose("story", 40)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c&nbsp;&amp;\n d<br>e<p>&lt;f&#x3e;", ["a bc & d e", "<f>"]),
        (
            "<title>t</title><script>'<p>no'</script><style>p{}</style><!-- no --><p hidden>no</p>yes",
            ["yes"],
        ),
        (
            "<header>no</header><nav>no</nav><div>a<ul><li>b<li>c</ul>d</div><form>no</form>",
            ["a", "b", "c", "d"],
        ),
        (
            "<p>no<article><header><h1>A</h1></header><p>b<aside>no</aside><footer>no</footer></article>",
            ["A", "b"],
        ),
        (
            "<article><p>yes</p><article>reply</article><span class='ad-slot'>no</span></article>",
            ["yes"],
        ),
        (
            f"<div>yes</div><section id=userComments><article>{STORY}</article></section>",
            ["yes"],
        ),
        (
            f"<form><div class='layout-sidebar'><h1>Title</h1><p>{STORY}</div></form>",
            ["Title", STORY],
        ),
        (
            "<div>no</div><main><p><a>Home</a> <a>News</a></p><p>see <a href=z>it</a> here</main>",
            ["see it here"],
        ),
        (
            "<article class='post tag-cookies'><h1>yes</h1></article><article><h2>teaser</h2></article>",
            ["yes"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";", ["A�"]),
        ("<![if x]>yes<![odd]><p class='cut off", ["yes"]),
    ],
    ids=range(12),
)
def test_extracts_article_blocks_from_markup(html, blocks):
    assert [text for _, text in extract_blocks(html) if text] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> </a> <svg> </svg> <![x <!-- <nav/> &# < x".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        text is None or text == text.strip()
        for _, text in extract_blocks("".join(fragments))
    )


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    assert len(extract_blocks("<div>x</i>" * 50_000)) == 50_000


def make_unmarked_page(story, quote=""):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return f"<div><div>Welcome</div><div><p>{story}</p><p>{quote}</p></div><div><p>We use biscuits.</p></div></div>"


def test_removes_repeated_subtrees_per_host(spark):
    stories = [prose(seed, 12) for seed in range(10)]
    quotes = ["A saying." if seed < 4 else "" for seed in range(10)]
    rows = [
        (
            n,
            f"https://user@Big.example:80/{n}",
            make_unmarked_page(stories[n], quotes[n]),
        )
        for n in range(10)
    ]
    expected = [(n, f"{stories[n]}\n\n{quotes[n]}".strip(), 2) for n in range(10)]
    full_text = f"Welcome\n\n{STORY}\n\nWe use biscuits."
    rows += [(20, "http://refetched.example/", make_unmarked_page(STORY))] * 6 + [
        (None, None, make_unmarked_page(STORY))
    ]
    expected += [(20, full_text, 0)] * 6 + [(None, full_text, 0)]
    long_text = prose("long", 200_000)
    rows += [
        (30, "http://big.example", None),
        (31, "no url", ""),
        (32, "//big.example?q", make_unmarked_page(long_text)),
    ]
    expected += [(30, "", 0), (31, "", 0), (32, long_text, 2)]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES.ddl), "host blocks text template"
    )
    extracted = extract_main_text(pages).select(
        "page_id", "text", "n_template_blocks", "host"
    )
    assert_same_rows(extracted, [(*row, "mine") for row in expected])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_removes_large_section_boilerplate_absent_from_most_host_pages(spark):
    quotes = (
        ["Sports desk notice."] * 100
        + ["Hinweis der Redaktion."] * 150
        + ["A saying."] * 99
    )
    rows = [
        (n, f"https://big.example/{n}", make_unmarked_page(prose(n, 12), quote))
        for n, quote in enumerate(quotes)
    ]
    expected = [(n, prose(n, 12), 3) for n in range(250)]
    expected += [(n, f"{prose(n, 12)}\n\nA saying.", 2) for n in range(250, 349)]
    extracted = extract_main_text(create_local_df(spark, rows, PAGES.ddl))
    assert_same_rows(extracted.select("page_id", "text", "n_template_blocks"), expected)


def test_does_not_materialize_page_text_outside_shuffle(spark):
    rows = [
        (n, f"https://big.example/{n}", make_unmarked_page(f"{STORY} {n}"))
        for n in range(10)
    ]
    with recorded_writes() as written_dfs:
        extracted = extract_main_text(create_local_df(spark, rows, PAGES.ddl))
    assert_same_rows(
        extracted.select("text", "n_template_blocks"),
        [(f"{STORY} {n}", 2) for n in range(10)],
    )
    assert not any(STORY in str(df.collect()) for df in written_dfs)


def test_query_extracts_full_text_of_each_sample_article(spark, larger_source):
    expected = []
    for page in PAGES.read(spark, larger_source).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
            for part in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        html_extraction(spark, larger_source).drop("n_template_blocks"), expected
    )
