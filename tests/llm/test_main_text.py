"""Test that articles embedded in synthetic page layouts are extracted exactly."""

import html
import math
import random

import numpy as np
import pytest

from creatorloom.llm.main_text import extract_main_text, gaussian_smooth, main_text
from creatorloom.llm.page_layout import compute_layout
from creatorloom.llm.page_lines import parse_page
from tests.llm.prose import sort_rows, prose

LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_TEXT = (
    "This is what somebody else had to say about it, at quite some length. " * 4
)
HEAD = (
    '<head><title>Site</title><style>p{}</style><script>var t="</p>x";</script></head>'
)

# Each layout is a (paragraph template, page template) pair. Pages have TITLE and BODY placeholders.
LAYOUTS = {
    "semantic": (
        "<p>{}</p>",
        f"""{HEAD}<header><h1>Site</h1></header><nav>{LINKS}</nav><div class=ad>{COMMENT_TEXT}</div><main>
        <article><header><h1>TITLE</h1><p>By nobody</p></header>BODY<footer>Tags</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>""",
    ),
    "unclosed": (
        "<P><b>{}<br>",
        f"<nav>{LINKS}</nav><article><h1>TITLE</h1>BODY</article>{COMMENT_TEXT}",
    ),
    "classes": (
        "<div class=para>\n  {}\n</div>",
        f"""<body class="sidebar"><div id="cookieBanner">{COMMENT_TEXT}</div><div class="page has-sidebar">
        <div class="story"><h2>TITLE</h2>BODY<form><p>{COMMENT_TEXT}</p></form></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div><div class="comment-list"><p>{COMMENT_TEXT}</p></div>""",
    ),
    "no hints": (
        "<p>{}</p>",
        f"""<div class=a>{LINKS}<span>Log in</span></div><div class=b><h1>TITLE</h1><div>BODY</div>
        </div><div class=c>{LINKS}<p><i>2025</i> <b>Site</b></p></div>""",
    ),
    "bare divs": (
        "<p>{}</p>",
        f"""<div><p>{COMMENT_TEXT}</p></div><div>{LINKS}</div><div><h1>TITLE</h1>BODY</div>
        <div><div><b>Somebody</b><p>{COMMENT_TEXT}</p></div></div><div>{COMMENT_TEXT}</div>""",
    ),
    "flat": (
        "<p>{}</p>",
        f"<div>{COMMENT_TEXT}</div>{LINKS}<h1>TITLE</h1>BODY<div>{COMMENT_TEXT}</div>",
    ),
    "table": (
        "{}<br> <br>",
        f"<table><tr><td>{LINKS}<td><h1>TITLE</h1>BODY<td>{COMMENT_TEXT}<tr><td>{LINKS}</table>",
    ),
    "one big form": (
        "<p>{}</p>",
        f"<form><div>{LINKS}</div><div><h1>TITLE</h1>BODY</div></form>",
    ),
    "interrupted": (
        "<section><p>{}<button>Share</button></section><div class=advert>Buy</div><!-- <p>x -->",
        f"<article><h1>TITLE</h1>BODY{LINKS}<p hidden>{COMMENT_TEXT}<article>{COMMENT_TEXT}</article></article>",
    ),
}


def render_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    (paragraph_template, page_template), rng = LAYOUTS[layout], random.Random(seed)
    sizes = [rng.choice([1, 3, 30, 90, 900]) for _ in range(rng.randrange(8))] + [60]
    blocks = [f"{prose(rng, size, 'bb')} <&>" for size in rng.sample(sizes, len(sizes))]
    body = "".join(paragraph_template.format(html.escape(block)) for block in blocks)
    return page_template.replace("TITLE", "A title").replace("BODY", body), "\n".join(
        ["A title", *blocks]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    for seed in range(40):
        page, article = render_page(layout, seed)
        assert main_text(page) == article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_zero_threshold_keeps_all_visible_lines(layout, monkeypatch):
    monkeypatch.setattr("creatorloom.llm.main_text.two_means_threshold", lambda *_: 0)
    page, article = render_page(layout, 0)
    assert (
        main_text(page)
        == "\n".join(line.text for line in parse_page(page).lines)
        != article
    )


def plain_selection(source: str, sigma: float = 5) -> str:
    page = parse_page(source)
    weights, boundary_counts, selected = compute_layout(page)
    rows, midpoints, densities = [], [], []
    for line, n_boundaries in zip(page.lines, boundary_counts):
        height = len(line.text) // 80 + 1
        rows += [None] * 10 * n_boundaries + [
            min((line.prose + 1) / line.tags, 150)
        ] * height
        midpoints.append(len(rows) - 1 - height // 2)
    for mid in midpoints:
        neighbors = [
            (i - mid, ratio)
            for i, ratio in enumerate(rows)
            if ratio and abs(i - mid) <= 16
        ]
        weighted = [
            (math.exp(-((offset / sigma) ** 2) / 2), ratio)
            for offset, ratio in neighbors
        ]
        densities.append(
            math.log1p(
                sum(w * ratio for w, ratio in weighted) / sum(w for w, _ in weighted)
            )
        )
    for _ in range(10):
        sizes = {i: page.lines[i].prose + 1 for i in selected}
        centroid = sum(densities[i] * size for i, size in sizes.items()) / sum(
            sizes.values()
        )
        scores = [density * weight for density, weight in zip(densities, weights)]
        selected = [
            i
            for i, score in enumerate(scores)
            if abs(score - centroid) <= abs(score - 0)
        ]
    return "\n".join(page.lines[i].text for i in selected)


def test_line_selection_matches_reference_implementation():
    rng = random.Random(0)
    pages = [render_page(name, seed)[0] for name in LAYOUTS for seed in range(5)]
    for _ in range(200):
        texts = (
            prose(rng, rng.choice([1, 4, 15, 60])) for _ in range(rng.randint(1, 12))
        )
        lines = (text.replace(" ", rng.choice([" ", " <i></i>"])) for text in texts)
        pages.append(
            "".join(f"<div class=c{rng.randrange(4)}><p>{line}</div>" for line in lines)
        )
    assert list(map(main_text, pages)) == list(map(plain_selection, pages))


def test_text_to_tag_ratio_filters_markup_and_smoothing_keeps_short_lines():
    rng = random.Random(1)
    first, second = prose(rng, 80), prose(rng, 80)
    dense_markup = "".join(
        f"<span><b>{word}</b></span> " for word in prose(rng, 40).split()
    )
    page = f"""<div class=a><p>{dense_markup}</div><div class=b><p>{first} {first}</div>
        <div class=c><p>Short.<p>{second}</div><div class=d><p>{dense_markup}</div>"""
    assert set(compute_layout(parse_page(page)).weights) == {1, 3}
    assert main_text(page) == f"{first} {first}\nShort.\n{second}"
    assert main_text(page, sigma=0.1) == f"{first} {first}\n{second}"


@pytest.mark.parametrize("title", ["<h1>A title</h1>", "<h3>A title</h3>", ""])
@pytest.mark.parametrize(
    "wrapper",
    [
        'div class="content-sidebar-wrap"',
        'div class="widget Blog"',
        'div class="page ads-enabled"',
        'div id="sponsored"',
        'article class="post comments-open"',
        'article class="post topic-social-media"',
    ],
)
def test_keeps_article_in_wrapper_with_boilerplate_class_or_id(wrapper, title):
    blocks = [prose(random.Random(seed), 50) for seed in range(3)]
    page = f"""<nav>{LINKS}</nav><{wrapper}>{title}<p>{"<p>".join(blocks)}</{wrapper.split()[0]}>
        <footer>{COMMENT_TEXT}</footer>"""
    assert main_text(page) == "\n".join(["A title"] * bool(title) + blocks)


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_header_lead_and_related_work_section(box):
    lead, body, related = (prose(random.Random(size), size) for size in (20, 150, 40))
    page = f"""<nav>{LINKS}</nav><{box}><header><h1>A title</h1><p>By nobody</p><p>{lead}</p>
        </header><p>{body}</p><section id="related-work"><h2>Related work</h2><p>{related}</p>
        </section><div class="related-posts"><p>{COMMENT_TEXT}</p></div></{box}>"""
    assert main_text(page) == "\n".join(
        ["A title", lead, body, "Related work", related]
    )


@pytest.mark.parametrize(
    "comments",
    [
        "<div><h2>3 Comments</h2>{0}{0}{0}</div>",
        "<h2>Leave a reply</h2><div>{0}</div>",
        "<div><h4>Kim</h4>{0}</div><div><h4>Alex</h4>{0}</div>",
        "<div class=x><h2>What our readers think</h2>{0}</div>",
    ],
)
def test_removes_comments_under_heading_without_class_hint(comments):
    body = prose(random.Random(2), 70)
    page = f"<div><h1>A title</h1><p>{body}</p></div>{comments.format(f'<p>{COMMENT_TEXT}</p>')}"
    assert main_text(page) == f"A title\n{body}"


def test_keeps_long_lists_tables_and_code_inside_article():
    body = prose(random.Random(3), 150)
    cells = [str(number) for number in range(100, 300)]
    elements = f"""<ul><li>{"<li>".join(cells)}</ul><table><tr><td>{"<td>".join(cells)}</table>
        <pre>x = 1 <span class=comment># one</span></pre>"""
    for tag in ("article", "div"):
        page = f"<nav>{LINKS}</nav><{tag}><h1>A title</h1><p>{body}</p>{elements}<p>End</{tag}>"
        expected = ["A title", body, *cells, *cells, "x = 1 # one", "End"]
        assert main_text(page) == "\n".join(expected)


def test_keeps_body_after_separate_title_block():
    page = f"<div><h1>{COMMENT_TEXT[:60]}</h1><p>{COMMENT_TEXT[:40]}</p></div><div><p>{COMMENT_TEXT}</p><p>End</p></div>"
    assert main_text(page).endswith(f"{COMMENT_TEXT.strip()}\nEnd")


@pytest.mark.parametrize("paragraphs", [1, 3, 10, 40])
@pytest.mark.parametrize(
    "between", ["", f"<div class=share>{LINKS}</div>", "<div class=wrap>"]
)
def test_extracts_article_split_across_containers(paragraphs, between):
    rng = random.Random(paragraphs)
    lead, *body, ending = (prose(rng, 45, "bb") for _ in range(paragraphs + 2))
    page = f"""<div class=intro><p>{COMMENT_TEXT}</p></div><div class=top><h1>A title</h1><p>{lead}</div>
        {between}<div class=story><p>{"<p>".join(body)}</div><div class=last><p>{ending}</div>
        <div>{LINKS}</div><div class=bottom><p>{COMMENT_TEXT[:140]}</p></div>"""
    assert main_text(page) == "\n".join(["A title", lead, *body, ending])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&nbsp;\n b<i>c</i> &#233;&#x1F600;&amp;amp;<br>d</p>", "a bc é😀&amp; d"),
        ("no markup at all", "no markup at all"),
        ("<article><p>See <a href=x>this page</a>.</p></article>", "See this page."),
        (f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        ("</p></div><p>stray ends", "stray ends"),
        ("<![bogus[ x ]]><p>after a bad section</p>", "after a bad section"),
        ("<p>a &#" + "9" * 5000 + "; b</p>", "a � b"),
    ],
    ids=range(7),
)
def test_small_pages(page, text):
    assert main_text(page) == text


def test_smoothing_preserves_sum_and_peak_position():
    smoothed = gaussian_smooth(np.eye(21)[10], 2.0)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed.argmax() == 10


def test_handles_edge_case_rows(spark):
    long_page = "<p>Some words.</p>" * 30_000
    deep_page = "<div>" * 30_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, long_page),
        (4, deep_page),
        (4, deep_page),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    pages_df = pages_df.selectExpr("*", "0 AS text", "'own' AS _result")
    texts = ["", "", "x", "\n".join(["Some words."] * 30_000), "deep", "deep"]
    result_df = extract_main_text(pages_df).select("page_id", "text", "_result")
    assert sort_rows(result_df) == sort_rows(
        (id_, text, "own") for (id_, _), text in zip(rows, texts)
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
