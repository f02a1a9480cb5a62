"""Tests for the HTML functions on synthetic pages, many of them deliberately malformed."""

import random
from html import unescape
from html.entities import html5

from pyspark.sql import functions as F

from creatorloom.functions import html
from tests.support import dom
from tests.support.tables import evaluate

BOX = html.Selector("div", css_class="box")


def box_texts(page):
    return F.transform(
        html.select(html.to_fragment(page), BOX), lambda box: html.inner_text(box)
    )


def page_links(page):
    return html.links(html.to_fragment(page))


def page_text(page):
    return html.inner_text(html.to_fragment(page))


def assert_cases(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_elements_end_at_matching_end_tag(spark):
    cases = {
        "<div class=box>a<div>b<div>c</div></div>d</div>e": ["abcd"],
        "<div class=box>a<div class=box>b</div>c</div>": ["abc", "b"],
        "</div><div class=box>a</DIV ></div><div class=box></div>": ["a", ""],
        "<main><div class=box>left</main> open": ["left open"],
        "<div class=box>a<divider>b</divider></div>": ["ab"],
        "<div class=box>cut <a href='x": ["cut "],
        "<div class=box>" + "<div>" * 500 + "deep" + "</div>" * 501 + "after": ["deep"],
        "div class=box>not a tag": [],
        "": [],
        None: None,
    }
    assert_cases(spark, box_texts, cases)


def test_class_is_a_list_of_case_sensitive_names(spark):
    matching = [
        'class="a box"',
        "CLASS = 'box\nb'",
        'id="1"class="box"',
        'class="b&#111;x"',
    ]
    non_matching = [
        'class="boxes"',
        'class="Box"',
        'data-class="box"',
        "title=' class=box '",
        "class",
    ]
    cases = {f"<DIV {attributes}>a</div>": ["a"] for attributes in matching}
    assert_cases(
        spark,
        box_texts,
        cases | {f"<div {attributes}>a</div>": [] for attributes in non_matching},
    )


def test_tags_in_comments_scripts_and_attribute_values_are_ignored(spark):
    cases = {
        "<!-- <div class=box>a</div> -->": [],
        "<!-- never closed <div class=box>a</div>": [],
        "<SCRIPT>'<div class=box>a<!--'</script ><div class=box>b</div>": ["b"],
        "<p title='<div class=box>'>a</p>": [],
        "<p title='<!--'><div title='>' class=box>a</div>": ["a"],
        "<div class=box>a<!-- </div> -->b<style>p{}</style>1 < 2</div>": ["ab1 < 2"],
        "<div class=box>&lt;/div&gt;a</div>": ["</div>a"],
    }
    assert_cases(spark, box_texts, cases)


def test_links(spark):
    cases = {
        """<a name=r><A HREF=a><a data-href="x" href = ' b '>""": ["a", " b "],
        "<a href><abbr href=c>": [""],
        '<a href="?a=1&amp;b=2&copy=3&amp;amp;&#x40;">': ["?a=1&b=2&copy=3&amp;@"],
        """<a href="it's"><a href='say "x"'><a href=a"b>""": ["it's", 'say "x"', 'a"b'],
    }
    assert_cases(spark, page_links, cases)


def test_entity_decoding_matches_stdlib(spark):
    code_points = (0, 9, 65, 128, 129, 159, 160, 0xD800, 0x1F600, 0x110000, 10**30)
    texts = [
        " ".join(f"&{name}" for name in html5),
        " ".join(
            f"&#{code_point}; &#x{code_point:x}; &#X0{code_point:X} "
            for code_point in code_points
        ),
        "&amp;lt; &copy2025 &nbspx &unknown; &; &# &#x; && a&",
    ]
    assert_cases(spark, page_text, {text: unescape(text) for text in texts})


def test_extract_single_text_nodes(spark):
    cases = {
        "<span>a</span><span><b><i>&#64;b</i></b></span>": ["a", "@b"],
        "<span>a<b>b</b></span><span><br>c</span><span><b></b>d</span><span></span>": [],
        "<span>mixed <span>inner</span></span>": ["inner"],
        "<span><b>left open": ["left open"],
        "<span>" * 50_000: [],
        "<span><span>twice wrapped</span></span>": ["twice wrapped"],
    }
    assert_cases(
        spark,
        lambda page: html.extract_single_text_nodes(html.to_fragment(page), "span"),
        cases,
    )


def test_very_long_pages_are_fully_parsed(spark):
    filler = [
        "<!--" + "<>-" * 100_000 + "-->",
        "<script>" + "a<b;" * 100_000 + "</script>",
        "<p " + "a='b' " * 50_000 + ">",
        "<div>x</div>" * 20_000,
    ]
    assert evaluate(spark, box_texts, ["".join(filler) + "<div class=box>end"]) == [
        ["end"]
    ]


def test_page_with_many_elements_is_parsed_in_one_pass(spark):
    numbers = [str(number) for number in range(100_000)]
    page = "".join(f"<div class=box><div>{number}</div></div>" for number in numbers)
    assert evaluate(spark, box_texts, [page]) == [numbers]


def test_unknown_entity_falls_back_to_known_prefix(spark):
    texts = [
        "&copy2025;",
        "&notin; &notit; &not;",
        "&copysr;&copysr",
        "&ampere;",
        "&unknown;",
    ]
    assert_cases(spark, page_text, {text: unescape(text) for text in texts})


def test_parsing_matches_stdlib_on_random_tag_soup(spark):
    tokens = [
        "<div>",
        "</div>",
        "</div>",
        "<div class=box>",
        "<DIV id=a class='b box'>",
        "<br>",
        "<b>",
        "</b>",
        "<a href='/a?b&amp;c'>",
        '<a title="x>y" href=z>',
        "<a>",
        "</a>",
        "<!--<div>-->",
        "<script>'</div>'</script>",
        "text",
        " ",
        "&amp;",
        "&#233;",
        "1 < 2",
        "é😀",
        "'",
        '"',
        ">",
    ]
    rng = random.Random(2)
    pages = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(1_500)]
    trees = {page: dom.parse(page) for page in pages}
    boxes = {page: tree.find_all("div", "box") for page, tree in trees.items()}
    assert_cases(
        spark, box_texts, {page: [box.text() for box in boxes[page]] for page in pages}
    )
    assert_cases(
        spark, page_links, {page: tree.links() for page, tree in trees.items()}
    )
    assert_cases(
        spark,
        lambda page: html.inner_text(
            html.select_first(html.to_fragment(page), BOX), trim_pieces=True
        ),
        {
            page: matches[0].text(trim_pieces=True) if matches else None
            for page, matches in boxes.items()
        },
    )
