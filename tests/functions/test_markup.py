"""Tests for HTML parsing. All pages are synthetic, and most are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.functions.markup import Field, PageReader
from tests.support.pages import parse_articles

FIELDS = [
    Field(),
    Field(tag="h2"),
    Field(attribute="data-x"),
    Field(tag="img", inside="data-r", take="@alt"),
    Field(inside="data-r", take="tag"),
]

FRAGMENTS = [
    *[
        "<article>",
        "<ARTICLE data-r>",
        "<article data-x>",
        "</article>",
        "</Article >",
        "<article/>",
    ],
    *[
        "<h2>",
        "</h2>",
        "<p>",
        "</p>",
        "<div data-r=1>",
        "</div>",
        "<p DATA-X='1'>",
        '<b data-x-y="data-x">',
    ],
    *[
        "<img>",
        '<img alt="a &amp; b">',
        "<img title='1 > 0' alt=c/>",
        "<img alt data-r/>",
        "<br/>",
        "</br>",
    ],
    *[
        "<!-- <article> -->",
        "<script>'</p><h2>'</script>",
        "<STYLE>a>b{}</STYLE>",
        "<!DOCTYPE html>",
        "<?x?>",
    ],
    *["text", " ", "\r\n", "&amp;amp;", "&#x27;", "&am", "p;", "a < b", "1 > 0", "😀"],
]


def read(html: str, field: Field) -> list[str | None]:
    return [value for (value,) in PageReader("article", [field]).records(html)]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40))
def test_matches_standard_parser(fragments):
    html = "<article>" + "".join(fragments)
    expected = [
        [article.value(field) for field in FIELDS] for article in parse_articles(html)
    ]
    assert PageReader("article", FIELDS).records(html) == expected


def test_distinguishes_missing_and_empty_elements():
    assert read("<article></article><article><h2></h2></article>", Field(tag="h2")) == [
        None,
        "",
    ]


def test_uses_first_match_even_if_attribute_is_missing():
    assert read("<article><img><img alt=x>", Field(tag="img", take="@alt")) == [None]


def test_match_in_nested_record_also_applies_to_outer_record():
    assert read(
        "<article>a<article><h2>b</h2></article><h2>c</h2></article>", Field(tag="h2")
    ) == ["b", "b"]


@pytest.mark.parametrize(
    "ending", ["<!-- <h2>", "<script><h2>", "<p class=", "<p class='x", "</p", "<![x"]
)
def test_ignores_truncated_markup_at_end_of_page(ending):
    assert read(f"<article>text{ending}", Field()) == ["text"]


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<!--", "<script ", "<script>", "<b>", "</b>"]
)
def test_handles_long_runs_of_malformed_markup(junk):
    assert read("<article><h2>title</h2>" + junk * 50_000, Field(tag="h2")) == ["title"]


def test_handles_oversized_numeric_character_reference():
    assert read(f"<article>a&#{'9' * 5000};b", Field()) == [
        "a\N{REPLACEMENT CHARACTER}b"
    ]


def test_rejects_invalid_take_argument():
    with pytest.raises(ValueError, match="takes"):
        Field(take="alt")


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            '<article>a<script src=/js/>var x="<article>q</article>"</script>b</article>',
            ["ab"],
        ),
        ('<article>a<script src="x"/>b</article>', ["ab"]),
        (
            "<!--><article>a</article><!---><article>b</article><!-- c --!><article>d</article>",
            ["a", "b", "d"],
        ),
        (
            f"<article>&#{'0' * 5000}65;&#{'0' * 9};</article>",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["slash in a value", "closed script", "short comments", "leading zeros"],
)
def test_markup_edge_cases(html, texts):
    assert read(html, Field()) == texts


def test_unmatched_end_tags_parse_in_linear_time():
    start = time.process_time()
    assert read("<article>" + "<p>x</i>" * 125_000, Field()) == ["x" * 125_000]
    assert time.process_time() - start < 10
