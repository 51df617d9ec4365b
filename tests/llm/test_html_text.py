"""Tests for main-text extraction from synthetic HTML pages."""

import html
import random
import re

import pytest

from platecast.llm import queries
from platecast.llm.html_text import extract_main_text
from tests.llm.support import (
    generate_text,
    read_rows,
    get_dataset_dir,
    with_conflicting_columns,
    write_dataset,
)

ARTICLE_PARAGRAPHS = [generate_text(n, 40) for n in range(4)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(-n, 6)}</a>' for n in range(1, 9)
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(f'reader {n}', 70)}</p></div>" for n in range(9)
)
COOKIE_NOTICE_HTML = "<p>We use cookies, as you may have guessed, to count visits.</p>"

LAYOUTS = {
    "semantic tags": f"<header>Site</header><nav><ul>{LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENTS_HTML}</aside></main><footer>{COOKIE_NOTICE_HTML}</footer>",
    "labelled divisions": f'<div id="topNav">{COOKIE_NOTICE_HTML}</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div id="comments"><article class="content">{COMMENTS_HTML}</article></div>',
    "no labels": f"<div><ul>{LINKS_HTML}</ul></div><div>{COOKIE_NOTICE_HTML}</div><div>{ARTICLE_HTML}</div><div>(c) Nobody</div>",
    "unlabelled comments": f"<div><div>{ARTICLE_HTML}</div></div><div>{COMMENTS_HTML[: COMMENTS_HTML.index('<div>', 1000)]}</div>",
    "notices beside the article": f"<p>{generate_text('notice', 30)}</p><article>{ARTICLE_HTML}</article><h3>More</h3>",
    "a table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>(c) Nobody</table>",
    "line breaks": f"<div><ul>{LINKS_HTML}</ul></div><div>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}</div><div>(c) Nobody</div>",
    "a division per paragraph": f"<div>Welcome</div><div>{''.join(f'<div>{text}</div>' for text in ARTICLE_PARAGRAPHS)}</div>",
    "split by an advert": f"<div><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}</div><div class='ad'>{COOKIE_NOTICE_HTML}</div>"
    f"<div><p>{ARTICLE_PARAGRAPHS[3]}</div><div><ul>{LINKS_HTML}</ul></div>",
    "sections": f"<article>{''.join(f'<section><div><p>{text}</p></div></section>' for text in ARTICLE_PARAGRAPHS)}</article>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div id="content">{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{COOKIE_NOTICE_HTML}</div></div></form>',
    "furniture inside": f"<article><p>{ARTICLE_PARAGRAPHS[0]}<script>write('<p>x</p>')</script></p><form>{COOKIE_NOTICE_HTML}</form>"
    f"<p>{ARTICLE_PARAGRAPHS[1]}<!-- <p>old</p> --><span class='share'>Share</span><div hidden>{COOKIE_NOTICE_HTML}</div>"
    f"<p style='display: none'>x<P>{ARTICLE_PARAGRAPHS[2]}<ul>{LINKS_HTML}</ul><p>{ARTICLE_PARAGRAPHS[3]}<button>More</button></article>",
    "a misleading class": f'<article class="post category-social">{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}',
    "misleading section names": f'<article><p>{ARTICLE_PARAGRAPHS[0]}<section id="social-impact"><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}'
    f'</section><section id="related-work"><p>{ARTICLE_PARAGRAPHS[3]}</section><div class="related-posts">{COOKIE_NOTICE_HTML}</div>',
    "a lead in the header": f"<article><header><p>by someone<p>{ARTICLE_PARAGRAPHS[0]}</header><p>{'<p>'.join(ARTICLE_PARAGRAPHS[1:])}",
    "comments as articles": f"<article>{ARTICLE_HTML}<section>{COMMENTS_HTML.replace('div>', 'article>')}</section></article>",
    "an article in an article": f"<article><article>{ARTICLE_HTML}</article></article>",
    "a script with a slash": f"<article><script src=/js/>var hidden = 1;</script>{ARTICLE_HTML}</article>",
    "bare paragraphs": f"<title>Site</title><style>p {{}}</style>{ARTICLE_HTML}",
    "cut off": f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}<div cla",
    "nested deeply": "<div><span>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == "\n".join(ARTICLE_PARAGRAPHS)


def test_keeps_inline_text_and_table_rows_with_boilerplate_keyword_in_class():
    page = (
        '<article><p>The <span class="search-highlight">quick</span> fox and <a class="related-link">its den</a>,'
        '<table><tr class="header"><th>Year<tr><td>2020</table></article>'
    )
    assert extract_main_text(page) == "The quick fox and its den,\nYear\n2020"


@pytest.mark.parametrize("seed", range(40))
def test_extracts_article_from_random_pages_with_misleading_attributes(seed):
    rng = random.Random(seed)

    def random_misleading_attr() -> str:
        word = rng.choice(
            "social search related share side notice promo header comment banner menu".split()
        )
        return f'{rng.choice(["id", "class"])}="{rng.choice([f"tag-{word}", f"{word}-theory", f"{word}Lore"])}"'

    def render_paragraph(text: str) -> str:
        first, second, rest = text.split(" ", 2)
        return f"<p>{first} <span {random_misleading_attr()}>{second}</span> {rest}</p>"

    texts = [
        generate_text((seed, n), rng.randint(25, 60)) for n in range(rng.randint(3, 7))
    ]
    body = "".join(
        f"<section {random_misleading_attr()}>{render_paragraph(text)}</section>"
        for text in texts[2:]
    )
    page_parts = [
        f"<nav>{LINKS_HTML}</nav>",
        f"<div class=sidebar-right>{COMMENTS_HTML}</div>",
    ]
    page_parts += [f"<div id=cookie-notice>{COOKIE_NOTICE_HTML}</div>"]
    page_parts += [
        f"<ol class=comment-list>{COMMENTS_HTML}</ol>",
        f"<div><ul>{LINKS_HTML}</ul></div>",
    ]
    rng.shuffle(page_parts)
    tag = rng.choice(["article", "main"])
    page_parts.insert(
        seed % 6,
        f"<{tag} {random_misleading_attr()}>{''.join(map(render_paragraph, texts[:2]))}{body}</{tag}>",
    )
    assert extract_main_text("".join(page_parts)) == "\n".join(texts)


def test_prefers_titled_article_over_longer_comments():
    page = f'<form><div class="entry has-comments"><h1 id="search">Title</h1>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}'
    assert extract_main_text(page) == "\n".join(["Title", *ARTICLE_PARAGRAPHS])


def test_keeps_article_headings_lists_links_and_short_blocks():
    page = (
        "<article><header><h1>A &amp; B</h1><div>by someone</div></header><p> caf&eacute;\n\t&#x1F600;&nbsp;&lt;b&gt; "
        f"<b>bo</b>ld<p>Yes.<h2>Next</h3><ul><li>one<li><p>two</ul><blockquote><p>{ARTICLE_PARAGRAPHS[0]}</blockquote>"
        "<p><a href=x>A link</a><table><tr><td>1<td>2</table><pre><span class=comment># a  b</span></pre></article>"
    )
    expected = [
        "A & B",
        "café 😀 <b> bold",
        "Yes.",
        "Next",
        "one",
        "two",
        ARTICLE_PARAGRAPHS[0],
        "A link",
        "1",
        "2",
        "# a b",
    ]
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  words", "just words"),
        (f"<nav>{LINKS_HTML}</nav><footer>{COOKIE_NOTICE_HTML}</footer>", ""),
        ("</p></div>1 < 2 <![odd]>", "1 < 2"),
        ("<p>&#" + "9" * 5000 + "; &#000000000065;", "� A"),
        ("<article>" + "<p>again" * 50_000, "\n".join(["again"] * 50_000)),
    ],
    ids=[
        "empty",
        "no markup",
        "only furniture",
        "stray markup",
        "long references",
        "very long",
    ],
)
def test_handles_edge_case_pages(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize("count", [0, 4])
def test_query_preserves_null_and_duplicate_rows(count, spark, table, tmp_path):
    rows = [(1, "u", "<p>😀 x"), (1, "u", "<p>😀 x"), (None, None, None), (2, "v", "")][
        :count
    ]
    data_dir = write_dataset(
        tmp_path,
        pages=with_conflicting_columns(
            table("page_id long, url string, html string", *rows)
        ),
    )
    actual = queries.html_extraction(spark, data_dir).orderBy("page_id").collect()
    assert (
        actual
        == [
            (None, None, "", 0),
            (1, "u", "😀 x", 3),
            (1, "u", "😀 x", 3),
            (2, "v", "", 0),
        ][:count]
    )


def test_query_extracts_articles_from_dataset_pages(spark):
    def extract_expected_text(page: str) -> str:
        inner_html = re.sub(
            "<[^>]*$", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("<(?:p|h1|br)>", inner_html)
        )
        return "\n".join(" ".join(block.split()) for block in blocks if block.strip())

    actual = dict(
        queries.html_extraction(spark, get_dataset_dir("sf0.1"))
        .select("page_id", "text")
        .collect()
    )
    assert actual == {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_rows(get_dataset_dir("sf0.1"), "pages")
    }
