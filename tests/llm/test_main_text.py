"""Tests for main text extraction on synthetic sites, malformed HTML and the sample pages."""

import html
import re
from itertools import product

import pytest

from cartlake.llm import queries
from cartlake.llm.main_text import extract_main_text, vote_on_paths
from cartlake.llm.page_outline import parse_outline
from tests.llm.corpus import random_text, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "page_id long, url string, html string"
LONG_TEXT = random_text(0, 300)

SINGLE_PAGE_CASES = {
    "just text": "just text",
    f"<nav><a>Home</a></nav><main><h1>Title</h1><p>Body</p><aside>{LONG_TEXT}</aside></main>"
    f"<footer>{LONG_TEXT}</footer>": "Title\nBody",
    f"<div class='layout has-sidebar'><div id=header><h1>Site</h1></div><div class=post><h1>T</h1>"
    f"<div class=text><p>{random_text(1, 40)}</div></div><div class=side-widget>{LONG_TEXT}</div></div>": (
        f"T\n{random_text(1, 40)}"
    ),
    "<header>Site</header><article><header><h1>T</h1></header><section>One</section>"
    f"<section>{LONG_TEXT}</section><div class=ad-slot>Buy</div><form>Mail <input></form>"
    "<p class=notice>Cookies<p>Two <span hidden>no</span><button>Like</button>"
    "<ul><li><a>More</a><li><a>Links</a></ul>"
    f"<section id=comments><article class=comment>{LONG_TEXT * 9}</article></section></article>": (
        f"T\nOne\n{LONG_TEXT}\nTwo"
    ),
    f"<form><div class=menu>Home</div><div><p>{LONG_TEXT}<p>End</div></form>": f"{LONG_TEXT}\nEnd",
    "<article><p>Intro<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><th>e</table><pre> f\n g</pre>": (
        "Intro\na\nb\nc\nd\ne\nf g"
    ),
    "<article><h2 id=related-work>Related work</h2><pre>x <span class=comment># y</span></pre>": (
        "Related work\nx # y"
    ),
    "<nav>Home</nav><article></article><footer>Imprint</footer>": "",
    "<nav>Home</nav><div class=ad>Buy</div>": "",
}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;&#x41; <B>bo</B>ld\n\ttext",
            ["a &lt; b éA bold text"],
        ),
        ("<p><b>open<br><p>next</i></div>", ["open", "next"]),
        (
            '<title>t</title><script>"</p><p>"</script>a<style>p{}</style>b<!-- <p>c -->',
            ["ab"],
        ),
        ("<p title='a>b' x=it's>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<svg><path/><text>icon</text></svg>a<svg/>b<!-- never closed <p>c", ["ab"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        ("<a " * 50_000, []),
    ],
    ids=range(8),
)
def test_parses_text_blocks_from_edge_case_markup(markup, blocks):
    assert [text for _, text in parse_outline(markup).blocks] == blocks


def test_pages_without_host_fall_back_to_per_page_container(spark):
    pages = make_df(
        spark, SCHEMA, [(n, None, page) for n, page in enumerate(SINGLE_PAGE_CASES)]
    )
    rows = extract_main_text(pages).orderBy("page_id").collect()
    assert [row.text for row in rows] == list(SINGLE_PAGE_CASES.values())


def test_host_consensus_overrides_page_container_and_removes_boilerplate(spark):
    def make_page(n, article, comments):
        return (
            f"<div class='w item-{1000 + n}'><div class=c1><p>{article}<div class=k>Support us."
            f"</div></div></div><div><div><div class=c2>{comments}</div></div></div>"
        )

    articles = [random_text(n, 100) for n in range(6)] + ["Short.", ""]
    rows = [
        (
            n,
            f"https://{'SITE' if n % 2 else 'site'}.example:80/{n}",
            make_page(n, text, random_text(-n, 30)),
        )
        for n, text in enumerate(articles)
    ]
    other_layout = [(n, "http://site.example", f"<main>{n}</main>") for n in (8, 9)]
    pages = make_df(spark, SCHEMA, rows + other_layout)
    path = "body>div.item-*.w>div.c1"
    consensus = "site.example", ["body>main", path], [f"{path}>div.k"]
    assert_same_rows(vote_on_paths(pages), [consensus])
    result = extract_main_text(pages).select("page_id", "text")
    assert_same_rows(result, enumerate([*articles, "8", "9"]))


def test_sites_without_semantic_container_names(spark):
    links = "<a href=/>Home</a> | <a href=/a>About us</a>"
    layouts = [
        "<div>{links}</div><div>{h1}{body}</div><div>{talk}</div><div>Imprint</div>",
        "<div id=w><div class=x1>{h1}{body}</div><div class=x2>{talk}</div></div>",
        "<div><div><h1>Site</h1></div><div class=a><div>{h2}</div><div>{body}</div></div>{talk}",
        "<table><tr><td>{links}<td>{h1}{body}<td>{talk}</table>",
        "<main><div class=entry>{h1}{body}</div><div class=z>{talk}</div></main>",
        "<div class=cookieBar>{talk}</div>{h1}{body}<div id=sideBar class=sideBar>{talk}</div>",
    ]
    rows, expected = [], []
    for n, (site, size) in enumerate(
        product(range(len(layouts)), [2, 40, 60, 90, 200])
    ):
        title, *paragraphs = (
            random_text(n, 4),
            random_text(n + 100, size),
            random_text(n + 200, size),
        )
        markup = f"<title>{title} - Site</title>" + layouts[site].format(
            links=links,
            h1=f"<h1>{title}</h1>",
            h2=f"<h2>{title}</h2>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            talk="".join(
                f"<div>{random_text(n + 300 * i, 40)}</div>" for i in (1, 2, 3)
            ),
        )
        rows.append((n, f"http://site{site}.example/{n}", markup))
        expected.append((n, "\n".join([title, *paragraphs])))
    result = extract_main_text(make_df(spark, SCHEMA, rows))
    assert_same_rows(result.select("page_id", "text"), expected)


def test_edge_case_rows(spark):
    url = "http://a.example"
    duplicate_html = "<article><h1>T</h1><div>Same</div></article>"
    rows = [
        (1, url, None),
        (2, "no url", ""),
        (None, None, "x"),
        *[(3, url, duplicate_html)] * 4,
    ]
    rows.append((4, url, "<article>" + "<p>line" * 100_000))
    pages = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "host text path winners _text"
    )
    expected = [(1, ""), (2, ""), (None, "x"), *[(3, "T\nSame")] * 4]
    expected.append((4, "\n".join(["line"] * 100_000)))
    assert_same_rows(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(make_df(spark, SCHEMA, [])).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir).drop("path"), expected)
