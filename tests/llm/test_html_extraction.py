"""Tests for main text extraction across many HTML layouts. All pages here are synthetic."""

import html
import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import to_sorted_tuples, make_prose

BLOCKS = ["The title", make_prose(1, 40), "No.", make_prose(2, 60), "End."]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
SUBTITLE = f"<h2>{BLOCKS[0]}</h2>"
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in half) for half in (BLOCKS[1:3], BLOCKS[3:])
)
BODY = FIRST + SECOND
LEAD = f"<p>{BLOCKS[1]}</p>"
REST = f"<p>{BLOCKS[2]}</p>{SECOND}"
TOPICS = ["legal-background", "side-effects", "related-work", "binary-search"]
SECTIONS = "".join(map("<section id={}><p>{}</section>".format, TOPICS, BLOCKS[1:]))
BOILERPLATE_HTML = f"<p>{make_prose(3, 30)}</p><p>{make_prose(4, 30)}</p>"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some other page</a>" * 5 + "</ul>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header>{TITLE}"
        f"<p>By someone</p></header>{BODY}<footer>Tags</footer><article>{BOILERPLATE_HTML}</article>"
        f"</article><section>{BOILERPLATE_HTML * 5}</section></main><aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}"
    ),
    "named divisions": (
        f"<div class='page has-sidebar'><div id=cookieNotice>{BOILERPLATE_HTML}</div><div class='post'>{TITLE}"
        f"{FIRST}<div class='ad-slot'>{BOILERPLATE_HTML * 2}</div>{SECOND}<form>{BOILERPLATE_HTML}</form>"
        f"<ol class='comments'><li>{BOILERPLATE_HTML * 9}</ol></div></div>"
    ),
    "title in a header": (
        f"<div id=header><h1>Site</h1></div><div class='post tag-cookies'><div class=entry-header>"
        f"{TITLE}<p>By someone</p></div><div>{BODY}<p class=leftsidebar>{make_prose(7)}</div></div>"
    ),
    "unnamed divisions": (
        f"<div>{LINKS_HTML}</div><div>{make_prose(5, 25)}</div><div><div>{TITLE}<div>{BODY}</div></div>"
        f"<div><h3>More</h3>{LINKS_HTML}</div></div><div>{f'<div>{BOILERPLATE_HTML}</div>' * 9}</div>"
        "<div>Legal</div>"
    ),
    "divisions as paragraphs": (
        f"{LINKS_HTML}<div>{''.join(f'<div>{text}</div>' for text in BLOCKS)}</div><div>Legal</div>"
    ),
    "article in two parts": (
        f"<div class=part>{TITLE}{FIRST}</div><aside>{BOILERPLATE_HTML}</aside><div class=part>{SECOND}</div>"
        f"<div class=other>{BOILERPLATE_HTML}</div>"
    ),
    "table": (
        f"<table><tr><td>Welcome<tr><td>{LINKS_HTML}<td><font>{'<br><br>'.join(BLOCKS)}</font>"
        f"<td>{make_prose(6, 20)}<tr><td>Legal</table>"
    ),
    "flat": f"<p>Welcome{LINKS_HTML}{TITLE}{BODY}{LINKS_HTML}<p>Legal",
    "wrapped in a form": f"<form>{LINKS_HTML}<div>{TITLE}{BODY}<button>Send</button></div></form>",
    "form around a page without a title": (
        f"<form><nav>{LINKS_HTML}</nav><div>{SUBTITLE}{BODY}</div><footer>{BOILERPLATE_HTML}</footer></form>"
    ),
    "wrapper named for its sidebar": (
        f"<div class=content-sidebar-wrap><article>{SUBTITLE}{BODY}</article>"
        f"<aside>{BOILERPLATE_HTML}</aside></div>"
    ),
    "article open to comments": (
        f"<article class='post comments-open'>{TITLE}{BODY}</article>"
        f"<div id=comments>{BOILERPLATE_HTML * 9}</div>"
    ),
    "one long comment as the only article": (
        f"<div>{TITLE}{BODY}</div><div id=comments><article>{BOILERPLATE_HTML * 9}</article></div>"
    ),
    "teasers as articles": f"<div>{TITLE}{BODY}</div><div><article><p>Read next</article></div>",
    "introduction and sections": (
        f"<nav>{LINKS_HTML}</nav><main>{TITLE}<section>{FIRST}</section>{LINKS_HTML}"
        f"<section class=last>{SECOND}</section></main><div>{BOILERPLATE_HTML}</div>"
    ),
    "lead and content": f"<main>{TITLE}{LEAD}<div class=content>{REST}</div></main>",
    "title, lead and body apart": (
        f"{LINKS_HTML}<div>{TITLE}<div class=lead>{FIRST}</div><div class=body>{SECOND}</div></div>"
        "<div>Legal</div>"
    ),
    "title and lead above the body": (
        f"<div class=a>{TITLE}{LEAD}</div><div class=b><div>{REST}</div></div>{LINKS_HTML}<div>{BOILERPLATE_HTML}"
    ),
    "sections about furniture words": (
        f"<article>{TITLE}{SECTIONS}<section id=comments>{BOILERPLATE_HTML}</section>"
        f"<div class=related-posts>{BOILERPLATE_HTML}</div></article>"
    ),
    "body for subscribers": f"{TITLE}<div class='article-body subscriber-content'>{BODY}</div>",
    "lead in the article's header": (
        f"<article><header>{TITLE}<p>By someone</p>{LEAD}</header>{REST}</article>"
    ),
    "named lead in a named header": (
        f"<div><div class=post-header>{TITLE}<p>By someone<p class=lead>{BLOCKS[1]}</div>{REST}"
    ),
    "headings in headers of their own": (
        f"<div>{TITLE}{LEAD}<div class=section-header><h2>{BLOCKS[2]}</h2></div>{SECOND}</div>"
    ),
    "headings that link to themselves": (
        f"<div><h1><a href=/>Site</a></h1>{LINKS_HTML}</div><div><h1><a href=/t>{BLOCKS[0]}</a></h1>"
        f"{LEAD}<h2><a href=#n>{BLOCKS[2]}</a></h2>{SECOND}<h3><a href=/n>Next</a></h3></div>"
    ),
    "linked title above the body": f"<div><h1><a href=/t>{BLOCKS[0]}</a></h1><div>{BODY}</div>",
    "rows of a grid": "".join(
        f"<div class=row><div class=col>{cell}</div></div>"
        for cell in (TITLE + FIRST + f"<p>{BLOCKS[3]}", f"<p>{BLOCKS[4]}")
    ),
    "quotation with its source": (
        f"<article>{TITLE}<blockquote>{LEAD}<footer>{BLOCKS[2]}</footer></blockquote>{SECOND}"
        "<footer>Tags</footer></article>"
    ),
    "comments under a bare heading": (
        f"<div>{TITLE}{BODY}<h2>Comments</h2><div><h4>A reader</h4>{BOILERPLATE_HTML}</div>{BOILERPLATE_HTML}</div>"
    ),
    "counted comments": (
        f"<main>{TITLE}{BODY}<section><h2>12 comments</h2>{BOILERPLATE_HTML}<h2>Yours</h2></section></main>"
    ),
    "counted comments above the body": (
        f"<main>{TITLE}{FIRST}<div><h4>3 comments</h4>{BOILERPLATE_HTML}</div>{SECOND}</main>"
    ),
    "long legal notice": f"<div>{TITLE}{BODY}</div><div><p>Copyright 2024 {make_prose(8, 30)}</div>",
    "hidden parts": (
        f"<title>t</title><article>{TITLE}<!-- <p>old</p> -->{FIRST}<p hidden>x</p>"
        "<style>p{}</style><SCRIPT>w('</p><p>no')</SCRIPT >"
        f"<div style='display: none'>y</div>{LINKS_HTML}{SECOND}"
    ),
}
HTML_FRAGMENTS = [
    *re.findall(r"<[^>]*>", "".join(LAYOUTS.values())),
    *BLOCKS * 20,
    *"<>'\"&",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "wrapper",
    [
        "{}",
        "<section>{}</section>",
        "<article>{}</article>",
        "<div class=row><div class=col>{}</div></div>",
    ],
)
def test_keeps_similar_sibling_sections_regardless_of_heading(wrapper):
    sections = [
        (topic, make_prose(n, 40), make_prose(-n, 40))
        for n, topic in enumerate(["A", "Comments", "C"])
    ]
    body = "".join(
        wrapper.format("<h2>{}</h2><p>{}</p><p>{}</p>".format(*section))
        for section in sections
    )
    page = (
        f"{LINKS_HTML}<div>{TITLE}{body}</div><div class=other>{BOILERPLATE_HTML}</div>"
    )
    assert extract_page_text(page).split("\n") == [
        BLOCKS[0],
        *(text for section in sections for text in section),
    ]


@pytest.mark.parametrize("name", ["cookies", "menu", "navigation", "advertising"])
def test_keeps_section_with_boilerplate_id_only_inside_article(name):
    make_section = f"<section id={name}>{{}}</section>".format
    page = f"<main>{make_section(BOILERPLATE_HTML)}<article>{TITLE}{FIRST}{make_section(SECOND)}</article></main>"
    assert extract_page_text(page).split("\n") == BLOCKS


def test_keeps_article_body_after_comment_count_in_byline():
    page = f"<article>{TITLE}<p>By someone</p><h5>3 comments</h5>{BODY}</article>"
    assert extract_page_text(page).split("\n")[-4:] == BLOCKS[1:]


def test_prefers_short_article_over_long_site_header():
    page = f"<header><h1>Site</h1>{BOILERPLATE_HTML}</header><div>{TITLE}<p>Closed today.</p></div>"
    assert extract_page_text(page) == "The title\nClosed today."


def test_boilerplate_only_page_returns_empty_text():
    page = f"<div class=sidebar><nav>{LINKS_HTML}</nav>{BOILERPLATE_HTML * 3}</div><form>{BOILERPLATE_HTML}</form><article>"
    assert extract_page_text(page) == ""


def test_handles_entities_whitespace_and_inline_markup():
    page = (
        "<article><p title='a > b'> 1 < 2 &amp;&amp;\n\t<b>un</b><i>broken</i>&nbsp;&#x41;&eacute;"
        f" &lt;p&gt; &amp;lt; <a href=x>link</a> &#{'9' * 5000};<p></p><p><a href=y>Only a link</a>"
    )
    assert (
        extract_page_text(page) == "1 < 2 && unbroken Aé <p> &lt; link �\nOnly a link"
    )


def test_keeps_inline_text_with_boilerplate_class_inside_paragraph():
    page = "<p>The <span class=share-price>42 dollar</span> <b class=ad>quote</b><p><b class=ad>Buy"
    assert extract_page_text(page) == "The 42 dollar quote"


def reference_content_indices(lengths, window=3, surge=80, dive=0):
    """Return the expected content line indices, based on sliding-window sums of line lengths.

    Content spans the first to the last run of sums that stay above ``dive`` and reach ``surge``.
    """
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    runs = [
        list(run)
        for is_above, run in groupby(range(len(sums)), lambda i: sums[i] > dive)
        if is_above
    ]
    dense_runs = [run for run in runs if max(sums[i] for i in run) >= surge]
    return [i for i in range(dense_runs[0][0], dense_runs[-1][-1] + 1) if lengths[i]]


def extract_content_indices(lengths, **kwargs):
    """Return the line indices extracted from a page with no semantic tags, classes or ids.

    A length of 0 produces a link-only line.
    """
    lines = (
        str(i).zfill(n) if n else "<a href=x>link</a>" for i, n in enumerate(lengths)
    )
    return list(map(int, extract_page_text("<p>".join(lines), **kwargs).split()))


LINE_LENGTHS_STRATEGY = st.lists(
    st.sampled_from([0, 0, 0, 0, 5, 20, 45, 200]), max_size=25
)


@given(
    LINE_LENGTHS_STRATEGY,
    LINE_LENGTHS_STRATEGY,
    st.integers(1, 5),
    st.integers(30, 150),
)
def test_unstructured_page_matches_sliding_window_reference(
    before, after, window, surge
):
    lengths = [*before, 150, *after]
    expected = reference_content_indices(lengths, window, surge)
    assert extract_content_indices(lengths, window=window, surge=surge) == expected


def test_content_boundaries_depend_on_both_density_thresholds():
    lengths = [30, 0, 0, 0, 10, 200, 5, 0, 0, 0, 90, 10, 0, 0, 0, 40]
    assert (
        extract_content_indices(lengths)
        == reference_content_indices(lengths)
        == [4, 5, 6, 10, 11]
    )
    text_indices = [i for i, length in enumerate(lengths) if length]
    assert (
        extract_content_indices(lengths, surge=0)
        == extract_content_indices(lengths, dive=-1)
        == text_indices
    )


def test_text_density_is_computed_across_plain_containers():
    low_density_div = "<div><p>Hello<p>Sign in</div>"
    page = f"{low_density_div}<div>{FIRST}</div><div>{SECOND}</div>{low_density_div}"
    assert extract_page_text(page).split("\n") == BLOCKS[1:]
    assert (
        extract_page_text(page, surge=0).count("Hello")
        == extract_page_text(page, dive=-1).count("Hello")
        == 2
    )


def test_window_size_determines_whether_gap_ends_content():
    page = f"{BODY}{LINKS_HTML}<p>Afterword"
    assert [
        extract_page_text(page, window).endswith("Afterword") for window in (5, 6)
    ] == [False, True]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "</b>", "<!--", "<a href='", "<script", "<p =", "&#"]
)
def test_handles_very_long_malformed_markup(unit):
    assert extract_page_text("<article>kept</article>" + unit * 100_000) == "kept"


def test_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        queries.html_extraction(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_edge_case_rows_and_empty_table(spark):
    paragraphs = [make_prose(seed, 50) for seed in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (LINKS_HTML, ""),
        ("😀 bare", "😀 bare"),
        ("😀 bare", "😀 bare"),
    ]
    cases += [("<p>".join(paragraphs), "\n".join(paragraphs))]
    cases += [("<div><p>a<p>b</div><div><p>c<p>d</div>", "a\nb")]
    rows = [(None, None, page, "extra", "extra") for page, _ in cases]
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages_df = spark.createDataFrame(rows, schema)
    expected = [(None, None, text, len(text)) for _, text in cases]
    assert to_sorted_tuples(extract_main_text(pages_df).collect()) == to_sorted_tuples(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
