import re
from collections import Counter
from datetime import date, datetime
from statistics import fmean

import pytest

from tallyloom.functions.markup import Field
from tallyloom.plans.reviews import crawl, queries, trends
from tallyloom.plans.reviews.cards import REVIEW_FIELDS, IncompletePagesError
from tallyloom.plans.reviews.tables import REVIEW_PAGES, WEB_PAGES
from tallyloom.session import create_local_df
from tallyloom.sources.stored import StoredTable, VersionedDirectory
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_while_writing
from tests.support.pages import parse_articles
from tests.support.tables import read_rows, write_rows

# Synthetic review card.
CARD_HTML = """<article><span data-consumer-name-typography="true">Ada <b>&amp;</b> Bo</span>
    <span data-consumer-reviews-count-typography>3<!-- --> reviews</span><img alt="Avatar">
    <div data-service-review-rating="4"><img alt="Rated 4 out of 5 stars"></div><h2> Fine </h2>
    <p data-service-review-date-of-experience-typography><b>Date of experience:</b> 1 May 2023</p></article>"""


@pytest.fixture(scope="module")
def fetches(source):
    return [
        dict(zip(REVIEW_PAGES.columns, row)) for row in read_rows(source, REVIEW_PAGES)
    ]


@pytest.fixture(scope="module")
def reviews(fetches):
    """Return every parsed review with its fetch columns, ordered by fetch ID and card number."""
    records = []
    for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"]):
        for card_no, card in enumerate(parse_articles(fetch["html"]), 1):
            review = {name: card.value(field) for name, field in REVIEW_FIELDS.items()}
            date_text = review["review_date_original"]
            rating_tokens = (review["review_rating"] or "").split(" ")
            review["review_date_original"] = date_text and date_text.rpartition(": ")[2]
            is_complete = all(
                card.find(field)
                for name, field in REVIEW_FIELDS.items()
                if name != "review_text"
            )
            records.append(
                {
                    **fetch,
                    **review,
                    "card_no": card_no,
                    "rating": [*rating_tokens, None][1],
                    "complete": is_complete,
                }
            )
    return records


def select_columns(records, columns):
    return [tuple(record[name] for name in columns) for record in records]


@pytest.mark.parametrize("query", [queries.reviews_extract, queries.reviews_rating])
def test_returns_one_row_per_card(spark, source, reviews, query):
    result_df = query(spark, source)
    assert_same_rows(result_df, select_columns(reviews, result_df.columns))


def test_rating_counts(spark, source, reviews):
    counts = Counter(
        pair
        for pair in select_columns(reviews, ["company", "rating"])
        if pair[1] is not None
    )
    assert_same_rows(
        queries.reviews_rating_counts(spark, source),
        [(*pair, n) for pair, n in counts.items()],
    )


def test_deduplication_keeps_first_occurrence_and_counts_duplicates(
    spark, source, reviews
):
    positions_by_key = {}
    for dedup_key, position in zip(
        select_columns(reviews, ["company", *REVIEW_FIELDS]),
        select_columns(reviews, ["fetch_id", "card_no"]),
    ):
        positions_by_key.setdefault(dedup_key, []).append(position)
    expected = [
        (*positions[0], *dedup_key, len(positions))
        for dedup_key, positions in positions_by_key.items()
    ]
    assert len(expected) < len(reviews)
    assert_same_rows(queries.reviews_distinct(spark, source), expected)


def test_page_audit(spark, source, fetches, reviews):
    expected = []
    for fetch in fetches:
        complete_flags = [
            review["complete"]
            for review in reviews
            if review["fetch_id"] == fetch["fetch_id"]
        ]
        status_conditions = {
            "no_html": fetch["html"] is None,
            "no_articles": not complete_flags,
            "incomplete": not all(complete_flags),
        }
        status = next(
            (status for status, applies in status_conditions.items() if applies), "ok"
        )
        expected.append(
            (
                fetch["fetch_id"],
                len(complete_flags),
                complete_flags.count(False),
                status,
            )
        )
    assert_same_rows(queries.reviews_page_audit(spark, source), expected)
    with pytest.raises(IncompletePagesError, match="fetch -8"):
        queries.reviews_page_audit(spark, source, strict=True)


def test_scan_returns_latest_fetch_per_page_in_range(spark, source, fetches):
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    valid_fetches = [
        fetch
        for fetch in sorted_fetches
        if 2 <= fetch["page_number"] <= 461 and fetch["html"] is not None
    ]
    latest_by_page = {
        (fetch["company"], fetch["page_number"]): fetch for fetch in valid_fetches
    }
    assert_same_rows(
        queries.reviews_scan_pages(spark, source, 2, 461),
        select_columns(latest_by_page.values(), REVIEW_PAGES.columns),
    )


def test_export_rerun_replaces_interrupted_export(spark, source, reviews, tmp_path):
    with stopped_while_writing("reviews_csv"):
        queries.reviews_export(spark, source, str(tmp_path))
    exported_df = queries.reviews_export(spark, source, str(tmp_path))
    rows_in_range = select_columns(
        [review for review in reviews if review["page_number"] <= 462],
        exported_df.columns,
    )
    assert_same_rows(
        exported_df, [[value or None for value in row] for row in rows_in_range]
    )
    assert (
        VersionedDirectory(spark, f"{tmp_path}/reviews_csv")
        .current()
        .endswith("00000002-full")
    )
    headers = {
        path.read_text().partition("\n")[0]
        for path in tmp_path.glob("reviews_csv/00000002-full/*.csv")
    }
    assert headers == {",".join(["company", *REVIEW_FIELDS, "page_number"])}


def test_strict_export_writes_nothing_if_review_is_incomplete(spark, source, tmp_path):
    with pytest.raises(IncompletePagesError):
        queries.reviews_export(spark, source, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_export_of_empty_input_returns_no_rows(spark, empty_source):
    assert queries.reviews_export(spark, empty_source).collect() == []


def test_extracts_article_text(spark, source):
    expected = [
        (page_id, article_no, article.value(Field(tag="h1")), article.text())
        for page_id, html in read_rows(source, WEB_PAGES)
        for article_no, article in enumerate(parse_articles(html), 1)
    ]
    assert_same_rows(queries.pages_article_text(spark, source), expected)


def test_reads_pages_from_html_files(spark, tmp_path):
    (tmp_path / "shop.example").mkdir()
    for page_number in (7, 500):
        (tmp_path / "shop.example" / f"page-{page_number}.html").write_text(CARD_HTML)
    expected = (
        "shop.example",
        "Ada & Bo",
        " Fine ",
        "1 May 2023",
        "Rated 4 out of 5 stars",
        "3 reviews",
        None,
        7,
    )
    assert queries.reviews_export(spark, f"files:{tmp_path}").collect() == [expected]
    assert (
        queries.reviews_page_audit(spark, f"files:{tmp_path}", strict=True).count() == 2
    )


def reference_parse_date(text):
    if not re.fullmatch(r"[0-9]{1,2} [A-Za-z]+ (19|[2-9][0-9])[0-9]{2}", text or ""):
        return None
    try:
        return datetime.strptime(text, "%d %B %Y").date()
    except ValueError:
        return None


def test_trend_job_writes_each_table_once_after_interrupted_write(
    spark, source, reviews, tmp_path
):
    distinct_reviews = {
        dedup_key: review
        for review in reviews[::-1]
        for dedup_key in select_columns([review], ["company", *REVIEW_FIELDS])
    }
    typed_rows = []
    invalid_rows = []
    stars_by_month = {}
    for review in distinct_reviews.values():
        card_key = select_columns([review], ["fetch_id", "card_no", "company"])[0]
        review_date = reference_parse_date(review["review_date_original"])
        stars = int(review["rating"]) if review["rating"] in list("12345") else None
        typed_rows.append((*card_key, review_date, stars))
        invalid_rows += (
            []
            if review_date
            else [(*card_key, "review_date", review["review_date_original"])]
        )
        invalid_rows += [] if stars else [(*card_key, "stars", review["review_rating"])]
        stars_by_month.setdefault(
            (review["company"], review_date and review_date.replace(day=1)), []
        ).append(stars)
    valid_stars_by_month = {
        key: [rating for rating in stars if rating]
        for key, stars in stars_by_month.items()
    }
    expected = [
        (*key, len(stars_by_month[key]), len(stars), fmean(stars) if stars else None)
        for key, stars in valid_stars_by_month.items()
    ]

    with stopped_while_writing("monthly_ratings"):
        queries.reviews_trend_job(spark, source, str(tmp_path))
    assert_same_rows(queries.reviews_trend_job(spark, source, str(tmp_path)), expected)
    stored_df = StoredTable(spark, f"{tmp_path}/reviews").read()
    assert_same_rows(
        stored_df.select("fetch_id", "card_no", "company", "review_date", "stars"),
        typed_rows,
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/invalid_values").read(), invalid_rows
    )


def test_dates_and_stars_are_parsed_strictly(spark):
    valid_rows = [
        ("07 March 2021", "Rated 4 out of 5 stars", date(2021, 3, 7), 4),
        ("29 fEBRUARY 2000", " 1", date(2000, 2, 29), 1),
        ("1 january 1900", "x 5", date(1900, 1, 1), 5),
    ]
    invalid_dates = [
        None,
        "",
        "29 February 1900",
        "31 December 1899",
        "0 May 2021",
        "7 Mar 2021",
        "7 March 21",
        "007 May 2021",
    ]
    invalid_dates += [
        " 7 May 2021",
        "7  May 2021",
        "7 May 2021\n",
        "\u0667 May 2021",
        "7 Augu\u017ft 2021",
        "May 7, 2021",
    ]
    invalid_ratings = [
        None,
        "",
        "4",
        "Rated 0",
        "Rated 6",
        "Rated 04",
        "Rated 4.5 out",
        "Rated  4",
        "Rated \u0664",
        "Rated 4\n",
    ]
    expected = [
        *valid_rows,
        *[
            (date_text, rating_text, None, None)
            for date_text in invalid_dates
            for rating_text in invalid_ratings
        ],
    ]
    input_df = create_local_df(
        spark,
        [row[:2] for row in expected],
        "review_date_original string, review_rating string",
    )
    assert_same_rows(trends.with_typed_values(input_df), expected)


def test_crawl_gaps(spark, tmp_path, monkeypatch):
    attempts = [
        ("a", 1, None),
        ("a", 1, CARD_HTML),
        ("a", 2, CARD_HTML * 2),
        ("a", 2, ""),
        ("a", 3, None),
        ("a", 3, None),
    ]
    attempts += [
        ("a", 5, None),
        ("a", 5, ""),
        ("a", 6, f"<!--{CARD_HTML}"),
        ("A", 900, None),
        ("b", -1, None),
    ]
    fetch_times = [datetime(2024, 1, 20 - n) for n in range(len(attempts))]
    rows = [
        (company, page, n, "url", fetch_times[n], html)
        for n, (company, page, html) in enumerate(attempts)
    ]
    write_rows(tmp_path, REVIEW_PAGES, rows)
    expected = [
        ("a", 3, 2, fetch_times[4], "no_html"),
        ("a", 4, 0, None, "never_fetched"),
    ]
    expected += [
        ("a", 5, 2, fetch_times[6], "no_articles"),
        ("a", 6, 1, fetch_times[8], "no_articles"),
    ]
    expected += [("A", page, 0, None, "never_fetched") for page in range(1, 463)]
    assert_same_rows(queries.reviews_crawl_gaps(spark, str(tmp_path)), expected)
    monkeypatch.setattr(crawl, "RUN_PAGES", 4)
    expected_in_range = [row for row in expected if 5 <= row[1] <= 17]
    assert_same_rows(
        queries.reviews_crawl_gaps(spark, str(tmp_path), 5, 17), expected_in_range
    )


@pytest.mark.parametrize(
    "query", [queries.reviews_trend_job, queries.reviews_crawl_gaps]
)
def test_empty_input_returns_no_trends_or_gaps(spark, empty_source, query):
    assert query(spark, empty_source).collect() == []
