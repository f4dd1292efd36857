"""Tests that extraction keeps the full article and drops boilerplate. All pages are synthetic."""

import random
import re
from collections import defaultdict
from html import unescape
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import html_extraction, queries
from ledgersieve.llm.html_blocks import parse_page
from ledgersieve.llm.html_extraction import extract_text, extract_main_text
from tests.llm.texts import by_id, generate_text, with_extra_columns


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{generate_text(seed + n, 6).capitalize()}, {generate_text(-seed - n, 7)}."
        for n in range(count)
    )


BLOCKS = ["The title", generate_sentences(10, 4), "Short.", "A heading", "one", "two"]
BLOCKS += [generate_sentences(20, 3), "Quoted", generate_sentences(30, 2)]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "opening": "<p>{1}<p>{2}</p>".format(*BLOCKS),
    "rest": (
        "<h2>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p><blockquote><p>{7}</p></blockquote><p>{8}</p>"
    ).format(*BLOCKS),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">Topic {n}</a></li>' for n in range(8))
    + "</ul>",
    "blurb": f"<h3>About us</h3><p>{generate_sentences(40, 2)}</p>",
    "notice": generate_sentences(50, 1),
    "comments": "<h3>Three opinions</h3>"
    + "".join(
        f"<div><div>reader{n} wrote</div><p>{generate_sentences(n, 5)}</p></div>"
        for n in (60, 70, 80)
    ),
    "teasers": "".join(
        f'<div><h4><a href="/{n}">Read on</a></h4><p>{generate_sentences(n, 1)}</p></div>'
        for n in (90, 95)
    ),
}
TAG_SOUP_PATTERN = r"</?(p|div|li|td|tr|h1|a|br|article|form|svg)( class=ad)?>|x\.| |<"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{notice}</p></header><nav>{menu}</nav><main><article>
        <header>{title}<p class=byline>By A. N. Author</p></header><section>{opening}</section>
        <aside>{blurb}</aside><section>{rest}</section><footer>{notice}</footer>
        <section id=comments>{comments}</section></article><section>{teasers}</section></main>
        <form><p>{notice}</p><input></form><footer>{notice}</footer>""",
    "named classes": """<body class="has-sidebar"><div id=cookieNotice><p>{notice}</p></div>
        <div class=top-menu>{menu}</div><div class=content-sidebar-wrap><div class=post>{title}
        <div class=entry>{opening}<div class="ad-slot"><p>{notice}</p></div>{rest}
        <p class=share>{notice}</p></div></div><div class=comments>{comments}</div>
        <div class=sidebar>{blurb}</div></div><div id=footer>{notice}</div>""",
    "meaningless classes": """<div class=q1>{notice}</div><div class=q2>{menu}</div><div class=q3>
        <div class=q4>{title}{opening}<div class=q5>{notice}</div>{rest}</div>
        <div class=q6>{comments}</div><div class=q7>{blurb}{teasers}</div></div>
        <div class=q8><p>{notice}</p></div>""",
    "no classes": """<div>{menu}</div><div><div>{blurb}</div><div>{title}<div>{opening}{rest}</div>
        <div>{comments}</div></div></div><div><p>{notice}</p></div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td>{title}{opening}{rest}<td>{blurb}
        <tr><td colspan=3>{notice}</table>""",
    "flat": "<div>{menu}</div>{title}{opening}{rest}<div>{blurb}</div><div>{notice}</div>",
    "split": """<div>{menu}</div><div class=a>{title}<div class=part>{opening}</div>
        <div class=b>{notice}</div><div class=part>{rest}</div></div><div class=c>{blurb}</div>""",
    "one form": """<form><div>{menu}</div><div>{title}{opening}{rest}</div>
        <div>{notice}</div></form>""",
    "nested articles": """<article>{title}{opening}{rest}<article><p>{notice}</p></article>
        </article><div>{blurb}</div>""",
    "one class": """<title>The title - Site</title><div class=box><h1>Site</h1>{notice}</div>
        <div class=box><div class=box><h2>The title</h2><div class=box>{opening}{rest}</div></div>
        <div class=box>{blurb}</div></div>""",
    "title apart": """<div>{menu}</div>{title}<div class=x>{opening}{rest}</div>
        <div>{blurb}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout].format(**PARTS)).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;\n\t b&nbsp;&#233;&#x1F642; &lt;p&gt; &amp;lt; </p>",
            "a & b é🙂 <p> &lt;",
        ),
        (
            "<P>un<b>brok</B>en <a href='/x>y'>link</a> 1 < 2, 3 > 2.",
            "unbroken link 1 < 2, 3 > 2.",
        ),
        ("<div>one<br>line.<br> <br/>Next.</div>", "one line.\n\nNext."),
        (
            '<title>t</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>a',
            "a",
        ),
        (
            "<p>a<span hidden>no</span><button>no</button></p><p style='display: none'>no</p>",
            "a",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("plain text", "plain text"),
        (
            "<nav>Home</nav><article></article><footer>All ours, since 1999.</footer>",
            "",
        ),
        ("<ul><li><a href=/a>a</a><li><a href=/b>b</a></ul>", ""),
    ],
    ids=range(10),
)
def test_converts_markup_to_plain_text(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<h2 id=side-effects>Side effects</h2><p>None.", ["Side effects", "None."]),
        ("<h2 id=comments>Comments</h2><p class=comment>Nice.", []),
        (
            "<section id=method><h2>Method</h2><p>Ours.</section>"
            "<section id=related-work><h2>2. Related work</h2><p>Theirs.</section>"
            "<section id=comments><h2>Comments</h2><p>Nice.</section>",
            ["Method", "Ours.", "2. Related work", "Theirs."],
        ),
        ("<section id=newsletter><h2>Newsletter</h2><p>Sign up.</section>", []),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", ["x = 1 # one"]),
        (
            "<p>As said in <a class=social href=/x>a post</a> today.",
            ["As said in a post today."],
        ),
        (
            "<p>It <a class=ad href=/x>Buy</a> ends. <a class=share href=/x>Share</a>",
            ["It ends."],
        ),
        (
            "<div role=search><p>Search the site.</div><p><label>Your name <input></label>",
            [],
        ),
    ],
    ids=range(8),
)
def test_detects_boilerplate_with_ambiguous_attributes(html, blocks):
    page = "<article>{title}{opening}{html}</article>".format(html=html, **PARTS)
    assert extract_main_text(page).split("\n\n") == BLOCKS[:3] + blocks


MISLEADING_CLASS_NAMES = [
    "content-sidebar-wrap",
    "layout right-sidebar",
    "post comments-open",
    "ad-free",
]
MISLEADING_CLASS_NAMES += [
    "article-body ad-free",
    "entry-content js-share-text",
    "social-history",
]


def build_misleading_page(seed: int) -> str:
    rng = random.Random(seed)
    wrapper_class, article_class = (
        rng.choice([*MISLEADING_CLASS_NAMES, "plain"]) for _ in range(2)
    )
    body_class = rng.choice([*MISLEADING_CLASS_NAMES[2:], "plain"])
    heading = rng.choice(["h1", "h2"])
    boilerplate = [
        "<nav>{menu}</nav>",
        "<div class=sidebar>{blurb}</div>",
        "<div>{notice}</div>",
    ]
    boilerplate += [
        "<div class=post-comments>{comments}</div>",
        "<footer>{notice}</footer>",
    ]
    before, siblings, after = (
        "".join(rng.sample(boilerplate, size)) for size in (1, 2, 2)
    )
    page = (
        f"{before}<div class='{wrapper_class}'><article class='{article_class}'><{heading}>The title</{heading}>"
        f"<div class='{body_class}'>{{opening}}<div class=ad-slot>{{notice}}</div>{{rest}}</div>"
        f"</article>{siblings}</div>{after}"
    )
    return page.format(**PARTS)


def test_misleading_class_names_do_not_drop_content():
    assert [
        n
        for n in range(2000)
        if extract_main_text(build_misleading_page(n)).split("\n\n") != BLOCKS
    ] == []


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "around, part, lines",
    [
        (
            "{}",
            "<section><h2><a href=#{0}>Part {0}</a></h2><p>{1}</section>",
            ["Part {0}", "{1}"],
        ),
        (
            "{}",
            "<section><p>{1}<p>Source: own data</section>",
            ["{1}", "Source: own data"],
        ),
        ("<ol>{}</ol>", "<li><p>Step {0}</p><p>{1}</p></li>", ["Step {0}", "{1}"]),
    ],
)
def test_similar_sections_are_not_classified_as_comments(wrapper, around, part, lines):
    sections = [(number, generate_sentences(number, 2)) for number in (1, 2)]
    html = around.format("".join(part.format(*section) for section in sections))
    page = (
        f"<nav>{{menu}}</nav><{wrapper}>{{title}}{{opening}}{html}</{wrapper}>".format(
            **PARTS
        )
    )
    expected = [line.format(*section) for section in sections for line in lines]
    assert extract_main_text(page).split("\n\n") == BLOCKS[:3] + expected


@pytest.mark.parametrize(
    "html, text",
    [
        ("The <span class=side-effect>nausea</span> passes.", "The nausea passes."),
        ("<span class=side-effect>Nausea</span> passes.", "Nausea passes."),
        ("It <strong class=ad>Buy</strong> ends<b hidden> never</b>.", "It ends."),
        (
            "It <script src=/a/>code()</script><script src='b'/>code()</script>ends.",
            "It ends.",
        ),
        ("It <script src='b'/>ends.<script>code()</script>", "It ends."),
        ("<b><p>It</b> ends.</p>", "It ends."),
    ],
)
def test_inline_elements(html, text):
    assert extract_main_text(f"<article><div>{html}</div></article>") == text


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout right-sidebar'><div><h2>The title</h2>{opening}{rest}</div>"
        "<div class=sidebar>{blurb}</div></div><footer>{notice}</footer>",
        "<article>{title}{opening}<div class='entry-content js-share-text'>{rest}</div></article>",
        "<article>{title}{opening}<section class=side-effects>{rest}</section></article>",
        "<article>{title}{opening}{rest}<div class=related-posts>{blurb}</div></article>",
        "<article>{title}{opening}{rest}<section><h3>Comments (2)</h3>"
        "<div><p>Ann<p>{notice}</div><div><p>Bo<p>{notice}</div></section></article>",
    ],
    ids=range(5),
)
def test_boilerplate_hints_are_weighed_against_size_position_and_other_classes(page):
    assert extract_main_text(page.format(**PARTS)).split("\n\n") == BLOCKS


def test_tag_path_stats_and_scores_match_tree_traversal():
    rng = random.Random(6)
    tags = rng.choices(["p", "h3", "pre"], k=60)
    leaves = (
        f"<{tag}>{generate_sentences(n, n % 4 + 1)}</{tag}>"
        for n, tag in enumerate(tags)
    )
    html = "".join(
        f"<div>{''.join(next(leaves) for _ in range(12))}</div>" for _ in range(5)
    )
    texts_by_path = defaultdict(list)
    for column in ElementTree.fromstring(f"<body>{html}</body>"):
        for leaf in column:
            texts_by_path[column, leaf.tag].append(leaf.text)
    paths = dict.fromkeys(html_extraction._PageStructure(*parse_page(html), {}).paths)
    for path, texts in zip(paths, texts_by_path.values(), strict=True):
        n_nodes = len(texts)
        length = len("".join(texts))
        n_punctuation = len(re.findall("[.,]", "".join(texts)))
        per_node_score = length / n_nodes * (1 + n_punctuation / n_nodes)
        assert (path.nodes, path.length, path.marks) == (n_nodes, length, n_punctuation)
        assert path.fused() == pytest.approx(
            (length * (1 + n_punctuation)) ** 0.5 * per_node_score**0.25
        )


@pytest.mark.parametrize("place", range(3))
def test_tag_path_ratios_find_main_text_without_class_hints(place):
    paragraphs = [generate_sentences(seed, 3) for seed in range(3)]
    columns = [
        [generate_text(n, 70) for n in range(4)],
        [f"{generate_text(n, 1)}." for n in range(12)],
    ]
    columns.insert(place, paragraphs)
    html = "".join(
        f"<div>{''.join(f'<p>{line}' for line in column)}</div>" for column in columns
    )
    assert extract_main_text(html).split("\n\n") == paragraphs


def test_handles_very_long_and_deeply_nested_pages():
    assert extract_main_text("<p>Word." * 50_000) == "\n\n".join(["Word."] * 50_000)
    assert (
        extract_main_text("<div><span>" * 50_000 + "Deep." + "</p>" * 50_000) == "Deep."
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_arbitrary_tag_soup_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_query_extracts_articles_from_sample_pages(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    for row, page in zip(
        by_id(queries.page_texts(spark, folder), "page_id"), pages, strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert list(row.values()) == [page["page_id"], page["url"], text, len(text)]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    pages = [(0, None), (1, ""), (2, "<p>🙂 a"), (2, "<p>🙂 a"), (None, "b")]
    df = with_extra_columns(
        spark.createDataFrame(pages, "page_id long, html string"), "text", "n_chars"
    )
    extracted = by_id(extract_text(df), "page_id")
    expected = [("", 0), ("", 0), ("🙂 a", 3), ("🙂 a", 3), ("b", 1)]
    assert [(row["text"], row["n_chars"]) for row in extracted] == expected
    assert extract_text(df.limit(0)).collect() == []
