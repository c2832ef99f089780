import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from tabwright.llm import queries
from tabwright.llm.html_extraction import extract_articles, extract_main_text
from tests.llm.helpers import collect_by_id, add_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, and the village moved its sheep uphill before dawn."
SECOND_PARAGRAPH = "By noon, with the rain easing, engineers had opened the old sluice, and the water began to fall."
COMMENT_TEXT = "Well, I was there, and honestly, it was worse, far worse, than this report, or any other, makes it sound."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<p>{COMMENT_TEXT}</p>" * 9
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, with a long title, number {n}</a></li>'
    for n in range(12)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<header><h1>Site</h1></header><nav>Home</nav><main>{ARTICLE_HTML}</main><aside><p>{COMMENT_TEXT}</p></aside><footer>x",
        f'<div class="post">{ARTICLE_HTML}</div><div id="commentList">{f"<p>{COMMENT_TEXT}</p>" * 30}</div>',
        f'<article>{ARTICLE_HTML}<section class="comments"><article><p>{COMMENT_TEXT}</p></article></section></article>',
        f"<article>{ARTICLE_HTML}</article><div><div><p>{COMMENT_TEXT}</p></div><div><p>{COMMENT_TEXT}</p></div></div>",
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy now</div><ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}</p></article>',
        f"<article><p>{FIRST_PARAGRAPH}</p><form><label>Join our list</label><button>Go</button></form><p>{SECOND_PARAGRAPH}</article>",
        f'<div><p>{FIRST_PARAGRAPH}<span hidden>no</span><script>if (a<b) x="</p>"</script><style>p{{}}</style><p>{SECOND_PARAGRAPH}',
        f'<div class="cookie-notice"><p>{COMMENT_TEXT}</p></div><div style="display: none">{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f'<div><div class="part"><p>{FIRST_PARAGRAPH}</p></div><div>Advert</div><div class="part"><p>{SECOND_PARAGRAPH}</p></div></div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f'<body class="sidebar-left"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div></form>',
        f"<!DOCTYPE html><![odd[ x ]]><title>T</title><!-- <p>old</p> --></div><P>{FIRST_PARAGRAPH}<P>{SECOND_PARAGRAPH}",
        f'<div class="widget-area"><article>{ARTICLE_HTML}</article></div><footer>&#{"9" * 5_000};</footer>',
        "<div>" * 20_000 + ARTICLE_HTML,
        f'<div class="post">{ARTICLE_HTML}</div><section id="comments"><article>{COMMENTS_HTML}</article></section>',
        f"<div>{ARTICLE_HTML}</div><div><div><h3>12 Comments</h3></div>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section><h1>Comments (9)</h1>{COMMENTS_HTML}</section></article>",
        f"<div>{ARTICLE_HTML}</div><div itemprop=comment>{COMMENTS_HTML}</div><div class='usercomments'>{COMMENTS_HTML}</div>",
        f'<article class="comments-open topic-social-media">{ARTICLE_HTML}</article><div id="comments">{COMMENTS_HTML}</div>',
        f'<div class="content-sidebar-wrap"><div class="content">{ARTICLE_HTML}</div><div class="side">{COMMENT_TEXT}</div></div>',
        f'<form><div class="mainmenu">{COMMENT_TEXT}</div><div class="story">{ARTICLE_HTML}</div></form>',
        f'<div class="story">{ARTICLE_HTML}</div><div class="side-bar"><div class="content">{COMMENTS_HTML}</div></div>',
        f'<div id="cookiebar">{COMMENTS_HTML}</div><div class="alert">{COMMENTS_HTML}</div><div class="commentary">{ARTICLE_HTML}</div>',
        f"<div>{ARTICLE_HTML}</div><div><article><h3><a href=/a/>More</a></h3><p>A short teaser of another story.</article>",
        f'<font><div class="ad">Buy</font> {COMMENT_TEXT}</div><div title="a > b"><svg/>{ARTICLE_HTML}</div><!-- cut <p>off',
        f"<article><header><h2>{FIRST_PARAGRAPH}</h2></header><p>{SECOND_PARAGRAPH}</p></article>",
        f"<main><header><h1>{FIRST_PARAGRAPH}</h1></header><p>{SECOND_PARAGRAPH}</p></main>",
        f'<div><div class="entry-header"><h1>{FIRST_PARAGRAPH}</h1></div><div class="entry-content"><p>{SECOND_PARAGRAPH}</div></div>',
    ],
    ids=lambda page: str(len(page)),
)
def test_removes_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_preserves_full_article_in_document_order():
    page = (
        "<article><header><h1>Flood</h1></header><section><h2>Night</h2>"
        f'<p>{FIRST_PARAGRAPH}</p><ul><li>One<li>Two</ul></section><p>See <a href="/map">the map of the valley</a>.</p>'
        "<blockquote>Un<b>believ</b>able &amp; wet&#33;\n\t&lt;sic&gt;&nbsp;caf&eacute;</blockquote></article>"
    )
    assert (
        extract_main_text(page)
        == f"Flood Night {FIRST_PARAGRAPH} One Two See the map of the valley. Unbelievable & wet! <sic> café"
    )


@pytest.mark.parametrize(
    "damage",
    [
        "<a " * 50_000,
        "<!-- a >" * 50_000,
        "<![CDATA[ a >" * 50_000,
        "<li><ul>" + "<b>" * 30_000 + "<li></li>" * 30_000,
        "<a href=x><div>" + "<i>" * 30_000 + "<a></a>" * 30_000,
        "<blockquote>x" * 30_000,
    ],
    ids=lambda markup: markup[:12],
)
def test_parses_malformed_markup_in_linear_time(damage):
    start_time = time.process_time()
    assert extract_main_text(f"<article>{ARTICLE_HTML}{damage}").startswith(
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert time.process_time() - start_time < 5


def test_normalises_whitespace_for_random_markup():
    rng = random.Random(5)
    tags = "a article b br div form h1 h2 header li main p script table td".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>", "<{} href=x />")
    ]
    fragments += [
        "<",
        ">",
        '"',
        "<!--",
        "-->",
        "&nbsp;",
        "&#1;",
        " ",
        "Comments",
        FIRST_PARAGRAPH,
    ] * 3
    for _ in range(5_000):
        text = extract_main_text("".join(rng.choices(fragments, k=25)))
        assert text == " ".join(text.split())


def test_handles_edge_case_pages_and_conflicting_columns(table):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (4, "just 🙂 text"),
        (5, f"<div>{ARTICLE_HTML * 5_000}</div>"),
    ]
    pages = add_conflicting_columns(
        table("page_id long, html string", [*rows, (None, "x"), (None, "x")]),
        "text",
        "n_chars",
    )
    actual = sorted(
        (row.page_id or 9, row.text, row.n_chars)
        for row in extract_articles(pages).collect()
    )
    long_text = " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5_000)
    expected_texts = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "just 🙂 text"),
        (5, long_text),
        (9, "x"),
        (9, "x"),
    ]
    assert actual == [(page_id, text, len(text)) for page_id, text in expected_texts]


def test_empty_input_returns_no_rows(table):
    assert extract_articles(table("html string", [])).collect() == []


def test_query_returns_article_element_text(spark, typical_dir):
    articles_by_id = collect_by_id(queries.page_articles(spark, typical_dir), "page_id")
    for page in pq.read_table(f"{typical_dir}/pages.parquet").to_pylist():
        inner_html = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())
        assert tuple(articles_by_id[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
