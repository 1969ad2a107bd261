"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreglass.llm.html_outline import Outline
from foreglass.llm.html_templates import _Template, infer_templates, extract_main_text
from foreglass.runtime import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows

FRAGMENTS = [
    *"<>/='\" x&#;!-",
    "<p>",
    "</p>",
    "<td>",
    "<tr>",
    "<a href",
    "</a>",
    "<div",
    "</div>",
    "<h1>",
]


def extract_without_template(markup: str) -> str:
    return _Template([], []).main_text(Outline(markup))


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = create_local_df(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        text
        for _, text in rows(
            extract_main_text(with_conflicting_columns(pages_df)), "page_id", "text"
        )
    ]


def make_non_semantic_page(seed: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    comments = "".join(
        f"<div class=c7><b>Reader {i}</b><p>{generate_text(seed * 9 + i, 25)}</div>"
        for i in range(seed % 4)
    )
    return f"""<div class=c1>The Daily Example</div><ul><li><a href=/a>{generate_text(seed, 2)}</a><li><a href=/b>Sport</a></ul>
        <div class=c2><div class=c3><p>{generate_text(500 + seed, 20)}</div>
        <div class=story><h1>Title {seed}</h1><p>We value your privacy.{"".join(f"<p>{p}" for p in paragraphs)}
        <div class=more><a href=/{seed}>{generate_text(seed + 50, 4)}</a></div><p>Print this page</div>
        <div class=talk>{comments}</div></div><div class=c9>All rights reserved.</div>"""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;lt;\n\t c</p>",
            "a&b <p> é😀 &lt; c",
        ),
        ("<P>un<B>bro</b>ken<br>next<p>second<li>third", "unbroken next second third"),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><title>no</title><p>yes',
            "yes",
        ),
        (
            "<p title='a > b'>yes <span hidden>no</span><button>no</button><svg/>too",
            "yes too",
        ),
        (
            "<nav>no</nav><article><header><h1>T</h1></header><p>a<aside>no</aside><p>b</article>no",
            "T a b",
        ),
        (
            "<article><p>a <a href=x>link</a> in a text<div class='user-comments'>no</div></article>",
            "a link in a text",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>body</div></form><form>no</form>",
            "T body",
        ),
        (
            "<div><h1>T</h1><div class=body><p>a long enough body</div></div><div>no</div>",
            "T a long enough body",
        ),
        (
            "<div><section><p>the longest part</section><section><p>end</section>",
            "the longest part end",
        ),
        (
            "<div class='post comments-open tag-ads'><p>yes &#" + "9" * 5000,
            "yes \ufffd",
        ),
        ("<footer>no</footer><script>never closed", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_without_template(markup, text):
    assert extract_without_template(markup) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_without_template("".join(fragments))
    assert text == " ".join(text.split())


def test_host_template_extracts_article_from_non_semantic_markup(spark):
    articles = [
        [
            generate_text(100 + i, 150),
            *["A sentence that many articles have."] * (i % 2),
        ]
        for i in range(12)
    ]
    articles[3] = ["Short."]
    pages = [
        (f"https://Paper.test/{i}", make_non_semantic_page(i, paragraphs))
        for i, paragraphs in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == [
        " ".join([f"Title {i}", *paragraphs]) for i, paragraphs in enumerate(articles)
    ]
    assert "We value your privacy." in extract_without_template(pages[0][1])


def test_template_for_rare_layout_on_large_host_generalises_to_unseen_pages(spark):
    rare_pages = [
        (
            f"https://paper.test/{i}",
            make_non_semantic_page(i, [generate_text(100 + i, 150)]),
        )
        for i in range(13)
    ]
    common_pages = [
        (f"https://paper.test/wiki/{i}", f"<div class=wiki><p>{generate_text(i)}</div>")
        for i in range(200)
    ]
    articles = [f"Title {i} {generate_text(100 + i, 150)}" for i in range(13)]
    assert extract_texts(spark, rare_pages[:12] + common_pages) == articles[:12] + [
        generate_text(i) for i in range(200)
    ]

    train_df, unseen_df = (
        create_local_df(spark, pages, "url string, html string")
        for pages in (rare_pages[:12] + common_pages, rare_pages[12:])
    )
    assert rows(extract_main_text(unseen_df, infer_templates(train_df)), "text") == [
        (articles[12],)
    ]


def test_template_extracts_body_outside_article_tag_but_excludes_comments(spark):
    headers = [
        f"<article><h1>Title {i}</h1><p>{generate_text(i, 9)}</article>"
        for i in range(6)
    ]
    bodies = [
        f"<div class=story><p>{generate_text(20 + i)}</div><div class=c3><p>{generate_text(40 + i, 9)}</div>"
        for i in range(6)
    ]
    comments = [
        "".join(
            f"<div class=c7><p>{generate_text(9 * i + j)}</div>"
            for j in range(1 + i % 3)
        )
        for i in range(6)
    ]
    pages = [(f"https://split.test/{i}", headers[i] + bodies[i]) for i in range(6)]
    pages += [
        (f"https://talk.test/{i}", f"{headers[i]}<div class=talk>{comments[i]}</div>")
        for i in range(6)
    ]
    leads = [f"Title {i} {generate_text(i, 9)}" for i in range(6)]
    assert (
        extract_texts(spark, pages)
        == [f"{leads[i]} {generate_text(20 + i)}" for i in range(6)] + leads
    )
    assert extract_without_template(pages[0][1]) == leads[0]


def test_handles_duplicate_null_and_long_pages(spark, without_broadcasts):
    long_text = " ".join([generate_text(1)] * 3000)
    pages = [("http://copies.test/a", "<p>The same page.</p>")] * 5 + [
        (None, "<p>No address.")
    ]
    pages += [
        ("http://a.test/", None),
        ("http://a.test/", ""),
        ("http://a.test/", f"<p>{generate_text(1)}" * 3000),
    ]
    assert extract_texts(spark, pages) == ["The same page."] * 5 + [
        "No address.",
        "",
        "",
        long_text,
    ]
