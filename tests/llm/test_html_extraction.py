"""Tests for HTML main text extraction. All pages are synthetic, including the malformed ones."""

import html
import re

import pytest

from tests.building import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import prose, with_conflicting_columns
from tickframe.llm.html_extraction import infer_templates, extract_main_text
from tickframe.llm.html_tokens import TAG
from tickframe.llm.queries import page_texts, read_table

PAGES_SCHEMA = "page_id long, url string, html string"

# Maps HTML to its expected main text. Each page is the only one on its host.
SINGLE_PAGE_CASES = {
    """<html><head><title>T</title><style>p{}</style><script>var t = "</p><p>x";</script></head><body>
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookieNotice">We use cookies</div>
    <article><header><h1>Fish &amp;
      chips</h1></header><p>One <b>bo</b>ld&#33; &lt;p&gt;<p><a href=/>Two</a><br>Three<ul><li>a<li>b</ul>
    <div class="ad-box">Buy</div><form>Mail<button>Go</button></form><p hidden>Unseen</p><!-- <p>note</p> -->
    <section class=comments><article><p>A much longer remark than all of the article itself</article></section>
    </article><aside>More</aside><footer>&copy; us""": "Fish & chips\nOne bold! <p>\nTwo\nThree\na\nb",
    "<div><a href=/>Home</a></div><div><p>The story itself, told at length.</p></div><div>Imprint</div>": (
        "The story itself, told at length."
    ),
    "<form><main><table><tr><td>a<td>b<tr><td>c<td>d</table></main></form>": "a\nb\nc\nd",
    f"""<form id=all><div class=menu>Home</div><div class="content-sidebar-wrap"><div><h1>Title</h1><p>{prose(1, 60)}
    </div><div class=sidebar><p>{prose(2, 90)}</div><form>Search</form></div></form>""": f"Title\n{prose(1, 60)}",
    f"<article></article><div class=comments-container><article>{prose(3, 60)}</article></div>": "",
    f"<div class=page-header><h1>Site</h1></div><form><p>{prose(4, 60)}</form>": "",
    "<article></article><footer>Only this</footer>": "",
    "<div><p>The story itself, in full.</div><div><article>Next</article><article>Last</article></div>": (
        "The story itself, in full."
    ),
    "just   text": "just text",
    "</p></div><![weird]><p><b>cut<i> off</b></p><p": "cut off",
    "<div>" * 3000 + "deep": "deep",
    "<article>" + "<p>line</p>" * 20_000: "\n".join(["line"] * 20_000),
    "": "",
    None: "",
}


def article(page_id: int) -> list[str]:
    shared_lines = ["A line that many articles quote."] * (page_id % 2)
    return [
        prose(page_id, 4),
        *(prose(100 * page_id + i, 40) for i in range(1 + page_id % 3)),
        *shared_lines,
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup to identify the article."""
    title, *paragraphs = article(page_id)
    comments = "".join(
        f"<div class=r><p>{prose(-page_id * 9 - i, 25)}</p></div>"
        for i in range(2 + page_id % 4)
    )
    return f"""
        <div class=a><p>{prose(777, 300)}</p></div>
        <div class=b><h2>{title}</h2>{"".join(f"<p>{text}</p>" for text in paragraphs)}<p>Follow us for more!</p></div>
        <div class=c>{comments}</div><div class=d>Page {page_id} of 12</div>"""


@pytest.fixture(scope="module")
def texts(spark) -> list[tuple]:
    rows = [
        (page_id, f"http://lone{page_id}.example/", page)
        for page_id, page in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [
        (100 + number, f"http://site.example/{number}", make_non_semantic_page(number))
        for number in range(1, 13)
    ]
    rows += [(200, "http://copies.example/", "<div><p>The same page</p></div>")] * 8
    rows += [(None, None, "<p>Nameless</p>")]
    return to_sorted_tuples(
        extract_main_text(with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))),
        "page_id",
        "text",
    )


@pytest.mark.parametrize("number", range(len(SINGLE_PAGE_CASES)))
def test_single_page_host_uses_markup_heuristics(texts, number):
    assert dict(texts)[number] == list(SINGLE_PAGE_CASES.values())[number]


def test_host_template_removes_boilerplate_and_comments(texts):
    assert [dict(texts)[100 + number] for number in range(1, 13)] == [
        "\n".join(article(n)) for n in range(1, 13)
    ]


def test_rare_layout_is_extracted_independently_of_dominant_layout(
    spark, no_broadcasts
):
    pages = {
        page_id: f"<div class=story><p>{prose(page_id, 400)}</div>"
        for page_id in range(1000, 1200)
    }
    expected = {page_id: prose(page_id, 400) for page_id in pages}
    for page_id in range(1, 13):
        pages[page_id] = (
            make_non_semantic_page(page_id)
            + f"<div class={prose(page_id // 2, 1)}></div>"
        )
        expected[page_id] = "\n".join(article(page_id))
    # A rare element nested in the dominant layout must not be selected instead of the enclosing article.
    for page_id in (50, 51):
        pages[page_id] = (
            f"<div class=story><p>{prose(page_id, 40)}<div class=box>{prose(page_id + 9, 200)}</div></div>"
        )
        expected[page_id] = f"{prose(page_id, 40)}\n{prose(page_id + 9, 200)}"
    rows = [
        (page_id, f"http://site.example/{page_id}", page)
        for page_id, page in pages.items()
    ]
    assert (
        dict(
            to_sorted_tuples(
                extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "page_id", "text"
            )
        )
        == expected
    )


def test_removes_boilerplate_from_nested_rare_layouts(spark):
    pages = [
        f"<div class=blog>{make_non_semantic_page(number)}</div>"
        for number in range(1, 7)
    ]
    pages += [
        f"<div class=blog><div class=post>{prose(seed, 40)}</div></div>"
        for seed in range(1000, 1070)
    ]
    pages += [f"<div class=story>{prose(seed, 40)}</div>" for seed in range(2000, 2800)]
    rows = [
        (page_id, f"http://site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    expected = ["\n".join(article(number)) for number in range(1, 7)]
    expected += [prose(seed, 40) for seed in [*range(1000, 1070), *range(2000, 2800)]]
    assert to_sorted_tuples(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    ) == list(enumerate(expected))


def test_duplicate_pages_are_preserved_and_not_treated_as_template(texts):
    assert texts.count((200, "The same page")) == 8
    assert texts[0] == (None, "Nameless")


def test_only_ordered_and_nested_equivalence_classes_are_valid(spark):
    # Equivalence classes: 1-2-3 is on every page, 4-5 repeats in one of its gaps, 6-7 varies in order, 8-9 spans token 2.
    pages = [
        [1, 4, 5, 4, 5, 2, 6, 7, 3],
        [1, 4, 5, 8, 2, 9, 7, 6, 3],
        [1, 8, 2, 9, 3],
        [1, 2, 10, 11, 3],
    ]
    rows = [
        ("host", index, tokens, [TAG] * len(tokens))
        for index, tokens in enumerate(pages)
    ]
    distinct_pages_df = frame(
        spark, rows, "host string, content long, tokens array<long>, kinds array<int>"
    )
    assert to_sorted_tuples(
        infer_templates(distinct_pages_df, 0.1), "token", "support"
    ) == [(1, 4), (2, 4), (3, 4), (4, 2), (5, 2)]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_generated_pages(
    spark, sample_dir, no_broadcasts
):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = to_sorted_tuples(read_table(spark, sample_dir, "pages"))
    assert to_sorted_tuples(page_texts(spark, sample_dir)) == [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in pages
    ]
