"""Tests for article extraction. All pages, reader comments and malformed markup are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_main_lines,
    gaussian_smooth,
)
from feedmart.llm.queries import main_texts
from tests.builders import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1>{note}</header><nav>{menu}</nav><div role=dialog>{note}</div><main>
        <article><header><h1>{title}</h1></header>{first}<aside>{note}</aside>{rest}<footer>{note}</footer>
        <section><article>{note}</article></section></article></main><form><p>{note}</form><footer>{note}</footer>""",
    "named": """<div id=topNav>{menu}</div><div class="cookie-bar"><p>{note}</div><div class="page has-sidebar">
        <div class=post><h1>{title}</h1>{first}<div class="ad">{note}</div>{rest}<div id=comments>{comments}</div></div>
        <div class=sidebar><p>{note}<p>{note}</div></div><div class=site_footer>{note}</div>""",
    "unnamed": """<div class=a>{menu}</div><div class=b><span>{note}</span></div><div class=c><h1>{title}</h1>{first}
        {rest}</div><div class=d>{comments}</div><div class=e>{menu}<p>{note}</div><div class=f>{note}</div>""",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{first}{menu}{rest}<div>{comments}</div></div><div>{note}</div>",
    "sections": """<div>{menu}</div><div><h1>{title}</h1><div class=x>{first}</div><div class=promo>{note}</div>
        <div class=x>{rest}</div></div><div>{menu}{note}</div>""",
    "continued": "<div class=x><h1>{title}</h1>{first}</div>{menu}<div class=x>{rest}</div><div>{note}</div>",
    "lead": "<div>{note}</div><div><h1>{title}</h1>{first}<div>{rest}</div></div><div>{menu}{note}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{note}<tr><td>{note}</table>",
    "form": "<form><nav>{menu}</nav><div><h1>{title}</h1>{first}{rest}</div><footer>{note}</footer></form>",
}


def text_of(page):
    return " ".join(extract_main_lines(page)[0])


def make_page_and_article(layout, seed):
    rng = Random(seed)
    title, *paragraphs = (
        generate_text(rng, num_words)
        for num_words in (4, 2, 120, 80, 1, rng.randint(130, 200), 100, 3)
    )
    parts = {
        "site": generate_text(rng, 2),
        "title": title,
        "first": "".join(f"<p>{text}</p>" for text in paragraphs[:3]),
        "rest": "<h2>{}</h2><p>{}<blockquote>{}</blockquote><ul><li>{}</ul>".format(
            *paragraphs[3:]
        ),
        "menu": "<ul>{}</ul>".format(
            "".join(f"<li><a href=/>{generate_text(rng, 2)}</a>" for _ in range(5))
        ),
        "note": generate_text(rng, 25),
        "comments": "".join(
            f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 60)}</p></div>"
            for _ in range(12)
        ),
    }
    head = "<!DOCTYPE html><head><title>Title</title><style>p {}</style><script>x = '<p>no</p>'</script></head>"
    return f"{head}<body>{LAYOUTS[layout].format(**parts)}", " ".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate_in_each_layout(layout):
    for page, article in (make_page_and_article(layout, seed) for seed in range(20)):
        assert text_of(page) == article


def test_uses_text_to_tag_ratios_without_semantic_hints():
    boilerplate = "".join(
        f"<p><b><i>{generate_text(Random(seed), 3)}</i></b></p>" for seed in range(100)
    )
    first = generate_text(Random(1), 50)
    second = generate_text(Random(2), 50)
    assert (
        text_of(f"<div>{boilerplate}</div><div><p>{first}<p>{second}</div>")
        == f"{first} {second}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain\n text, 1 < 2 AT&T", "plain text, 1 < 2 AT&T"),
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute; &amp;amp;\t&nbsp;c",
            "a&b <p> ééé &amp; c",
        ),
        (
            "<p>in<b>line</b><!-- no --> one<br>two<p>see <a href=/>this</a>",
            "inline one two see this",
        ),
        (
            "<p>shown<span hidden>no<span>no</span>no</span> <button>no</button>too",
            "shown too",
        ),
        (
            "<article><h1>Only</h1></article><div>a much longer text that lies outside the article</div>",
            "Only",
        ),
        (
            "<article><p>one<p><a href=/>linked</a><p>two<div style='display: none'>no</div>",
            "one linked two",
        ),
        ("<pre>x = 1 <span class=comment># kept</span></pre>", "x = 1 # kept"),
        (
            "<title>never closed<body></div></b><p>text<![odd[ ]]> more<a href='cut",
            "text more",
        ),
        ("<nav>menu</nav><footer>footer</footer><article></article>", ""),
        ("<p>a &#" + "9" * 5_000 + "; &#" + "0" * 5_000 + "98;", "a \ufffd b"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<div><p>first<p>first</div><div><p>other<p>other</div>", "first first"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_html_entities_and_whitespace(page, text):
    assert text_of(page) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "p div h1 a span li td article section nav main form svg script br".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} class=x href=/>", f"<{tag} id=ad />"]
            )
        )
        | st.sampled_from(
            [
                "word ",
                "some longer text ",
                "<",
                "<!",
                "<![",
                "<!--",
                "-->",
                "&",
                "&#",
                "'",
                "\0",
            ]
        ),
        max_size=40,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = text_of("".join(fragments))
    assert text == " ".join(text.split())


@given(st.lists(st.integers(1, 500), min_size=1, max_size=12))
def test_smoothing_and_clustering_match_reference(values):
    indices = range(len(values))
    weights = [
        [np.exp(-((i - j) ** 2) / 2) * (abs(i - j) <= 3) for j in indices]
        for i in indices
    ]
    ratios = gaussian_smooth(np.array(values, float), sigma=1.0)
    assert ratios == pytest.approx([np.average(values, weights=row) for row in weights])

    def sum_squared_errors(threshold):
        high = ratios[ratios >= threshold]
        return (
            np.square(ratios[ratios < threshold]).sum()
            + np.square(high - high.mean()).sum()
        )

    assert sum_squared_errors(cluster_threshold(ratios)) == pytest.approx(
        min(map(sum_squared_errors, ratios)), abs=1e-6
    )


def test_handles_null_empty_long_and_duplicate_pages_and_conflicting_columns(spark):
    htmls = [None, "", f"<nav>x</nav><p>{LONG_TEXT}", "<p>😀", "<p>😀"]
    pages = add_conflicting_columns(
        documents(spark, htmls, [None, 1, 2, 3, 3]).toDF("page_id", "html"),
        "text",
        "n_blocks",
    )
    actual = collect_sorted(
        extract_main_text(pages), "page_id", "text", "n_blocks", "n_page_blocks", "key"
    )
    expected = [
        (None, "", 0, 0),
        (1, "", 0, 0),
        (2, LONG_TEXT, 1, 2),
        (3, "😀", 1, 1),
        (3, "😀", 1, 1),
    ]
    assert actual == [(*row, "theirs") for row in expected]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert collect_sorted(
        extract_main_text(spark.sql("SELECT CAST(X'61FF' AS string) AS html")), "text"
    ) == [("a\ufffd",)]


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted(main_texts(spark, sample_dir)) == sorted(
        map(build_expected_row, read_table_rows(sample_dir, "pages"))
    )
