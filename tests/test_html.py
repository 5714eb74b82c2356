import random

from pyspark.sql import functions as F

from rollbook.functions import html
from tests.support.compare import assert_maps, evaluate
from tests.support.plain_ingest import Page


def links(page):
    return F.transform(
        html.anchors(page), lambda a: F.array(html.anchor_href(a), html.element_text(a))
    )


def test_anchors_are_parsed_in_any_case_and_quote_style(spark):
    cases = {
        '<a href="x">t</a>': [["x", "t"]],
        "<A\nHREF = 'it\"s' id=1>t</A >": [['it"s', "t"]],
        "<a class=c href=/a/b?c=d>t</a>": [["/a/b?c=d", "t"]],
        '<a title="a > b" download href=" x ">t</a>': [[" x ", "t"]],
        '<a title="href=no" data-href="no" href="x" href="no">t</a>': [["x", "t"]],
        '<a hreflang="es"href="x"/>t': [["x", "t"]],
    }
    assert_maps(spark, links, cases)


def test_markup_without_valid_anchors_yields_no_links(spark):
    pages = [
        "",
        '<a name="x">t</a><a href="">t</a><a href>t</a><a href=>t</a><a href="" href="x">t</a>',
        '<area href="x"><abbr href="x">t</abbr><link href="x"><a data-href="x">t</a>',
        '<!-- <a href="x">t</a> --><STYLE><a href="x"></style><script src=y>"<a href=x>"</script>',
        "<img alt='<a href=\"x\">t</a>'>",
        '<!-- never closed <a href="x">t</a>',
        '<a href="x"',
    ]
    assert_maps(spark, links, dict.fromkeys(pages, []) | {None: None})


def test_anchor_text_ends_at_closing_tag_next_anchor_or_end_of_page(spark):
    cases = {
        "<a href=1>one</a>no<a href=2>two<a name=n>no</a><a href=3> three": [
            ["1", "one"],
            ["2", "two"],
            ["3", "three"],
        ],
        '<a href=1><img alt=">"> a <abbr>b</abbr><!-- </a> -->  c&nbsp;</a>': [
            ["1", "a b  c"]
        ],
        "<a href=1>1 < 2 > 0</a>": [["1", "1 < 2 > 0"]],
        '<p title="<!--">it\'s</p><a href=1></a><!-- -->': [["1", ""]],
    }
    assert_maps(spark, links, cases)


def test_entities_are_decoded_once(spark):
    cases = {
        "a&amp;b&lt;&gt;&quot;&nbsp;": 'a&b<>"\xa0',
        "&amp;lt; &#38;amp;": "&lt; &amp;",
        "&#237;&#xF3;&#X1F600;&#00065;&#xFEFF;": "íó😀A\ufeff",
        "&#0;&#xD800;&#99999999999;": "\ufffd" * 3,
        "R&D &copy; &amp &#; &": "R&D &copy; &amp &#; &",
    }
    assert_maps(spark, html.decode_entities, cases)


def test_span_is_matched_by_exact_id(spark):
    cases = {
        '<span id="n_2">1</span><SPAN class=c ID=n> <b>2</b>&#51; </SPAN><span id=n>4</span>': "23",
        '<!-- <span id="n">1</span> --><div id="n">1</div><span id="N">1</span>': None,
        "<span data-id='n'>1</span><span id='n'></span>": "",
    }
    assert_maps(spark, lambda page: html.span_text(page, "n"), cases)


def test_anchors_in_random_markup_match_stdlib_html_parser(spark):
    fragments = [
        *(
            '<a href="x&amp;y">',
            "<A title='>' HREF=z>",
            "<a name=n>",
            '<a href="">',
            "</a>",
            "</A >",
        ),
        *(
            "<abbr href=x>",
            "</abbr>",
            '<img alt="</a>">',
            "<b>",
            "<br/>",
            "<!-- <a href=c> -->",
        ),
        *(
            "<script></script>",
            " ",
            "\n",
            "é",
            " < ",
            ">",
            "'",
            '"',
            "&lt;",
            "&#65;",
            "&nbsp;",
        ),
    ]
    rng = random.Random(7)
    pages = ["".join(rng.choices(fragments, k=25)) for _ in range(2000)]
    expected = {
        page: Page({"page_id": 0, "url": "", "html": page}).anchors for page in pages
    }
    assert_maps(
        spark,
        links,
        {page: list(map(list, anchors)) for page, anchors in expected.items()},
    )


def test_multi_megabyte_pages_are_fully_parsed(spark):
    filler = "<p class='x'>word</p><!-- c --> < " * 60_000
    page = (
        f"{filler}<a href=1>{'<b>x</b>' * 60_000}</a>{filler}<a href=2>end</a>{filler}"
    )
    assert evaluate(spark, links, [page]) == [[["1", "x" * 60_000], ["2", "end"]]]
