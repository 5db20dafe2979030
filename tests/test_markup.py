import time
import timeit
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.operators.markup import COMMENT_TAG, parse_pages
from pricelens.sources.schemas import PAGE_KEYS


def parse(html):
    (page,) = parse_pages([html])
    return page


def format_element_tree(element) -> str:
    """Serialize the element's content, formatting each child as `tag(content)`."""
    return (element.text or "") + "".join(
        f"{child.tag}({format_element_tree(child)}){child.tail or ''}"
        for child in element
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<P>a<BR>b<p>c", "p(abr()b)p(c)"),
        ("<p>a<div>b</div>", "p(a)div(b)"),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "ul(li(aul(li(b)li(c)))li(d))"),
        (
            "<table><tr><td><a>1<td>2<tr><th>3</table>x",
            "table(tr(td(a(1))td(2))tr(th(3)))x",
        ),
        (
            "<table><thead><tr><td>h<tbody><tr><td>b",
            "table(thead(tr(td(h)))tbody(tr(td(b))))",
        ),
        (
            "<table><tr><td><table><tr><td>in</table>out<td>2",
            "table(tr(td(table(tr(td(in)))out)td(2)))",
        ),
        (
            "<table><tr><td>1</td></tr><table><tr><td>2",
            "table(tr(td(1)))table(tr(td(2)))",
        ),
        ("<div><table><tr><td>a</div>b</table></div>c", "div(table(tr(td(ab))))c"),
        ("<a>1<a>2</a>", "a(1)a(2)"),
        ("<span/>a<a href=/x/>b</a>", "span()aa(b)"),
        ("a<!-- <b> -->c<!-->d<!-- never closed <i>", "a!()c!()d!()"),
        (
            "<script>if (1<2) t('</div><b>&amp;')</SCRIPT >x",
            "script(if (1<2) t('</div><b>&amp;'))x",
        ),
        ("1 < 2 <3 &lt;b&gt; &euro;&#x27;&nbsp;&", "1 < 2 <3 <b> €'\u00a0&"),
        ('<b>cut off<a href="x', "b(cut off!())"),
        ('<b>cut off<a title=">" <a title=">"', "b(cut off!())"),
    ],
)
def test_builds_expected_element_tree(html, expected):
    assert format_element_tree(parse(html)) == expected


def test_parses_attribute_syntax_variants():
    (link,) = parse(
        """<A HREF=/p?a=1&amp;b=2 Title = 'it"s > 1' hidden class="x" class="y" onclick="f('a')">"""
    )
    assert link.attrib == {
        "href": "/p?a=1&b=2",
        "title": 'it"s > 1',
        "hidden": "",
        "class": "x",
        "onclick": "f('a')",
    }


def test_fully_parses_deeply_nested_and_oversized_pages():
    # Synthetic, deliberately malformed markup.
    page = parse("<div>" * 50_000 + "</b>" * 50_000 + "&#" + "1" * 5000 + ";<i>end")
    assert [element.text for element in page.iter("i")] == ["end"]


def test_preserves_query_parameters_that_resemble_html_entities():
    (link,) = parse(
        '<a href="?id=1&currency=EUR&region=lt&copy=2&amp;x=&euro;&notit;" title="&copy 1&#33;">&copy=2'
    )
    assert link.attrib == {
        "href": "?id=1&currency=EUR&region=lt&copy=2&x=€&notit;",
        "title": "© 1!",
    }
    assert link.text == "©=2"


@pytest.mark.parametrize(
    "opening, closing",
    [("<i>", "x</b>"), ("<span>", "<p><li>"), ("<div>", "<!--"), ("", "<a ")],
)
def test_parses_malformed_markup_in_linear_time(opening, closing):
    # Synthetic, deliberately malformed markup.
    def measure_parse_time(count: int) -> float:
        page = opening * count + closing * count
        return min(
            timeit.repeat(
                lambda: parse(page), timer=time.process_time, number=1, repeat=3
            )
        )

    assert measure_parse_time(40_000) < 24 * measure_parse_time(5_000) + 0.05


@pytest.mark.parametrize("kind", PAGE_KEYS)
def test_leading_unclosed_tags_do_not_change_sample_page_trees(sample_data, kind):
    for body in (
        pq.read_table(sample_data / "sf0.001" / f"{kind}_pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    ):
        html = body.decode("utf-8", "replace") if isinstance(body, bytes) else body
        innermost = list(parse("<font>" * 5000 + html).iter("font"))[4999]
        assert format_element_tree(innermost) == format_element_tree(parse(html))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& !-[?",
                "a",
                "td",
                "table",
                "script",
                "<!--",
                "-->",
                "&#",
                "\x00",
            ]
        )
    )
)
def test_parser_handles_arbitrary_input(tokens):
    assert parse("".join(tokens)) is not None


@pytest.mark.parametrize("kind", PAGE_KEYS)
def test_sample_page_tags_and_text_match_stdlib_parser(sample_data, kind):
    class RecordingParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            tags.append((tag, {name: value or "" for name, value in attrs}))

        def handle_data(self, data):
            texts.append(data)

    for body in (
        pq.read_table(sample_data / "sf0.01" / f"{kind}_pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    ):
        html = body.decode("utf-8", "replace") if isinstance(body, bytes) else body
        tags, texts, reference_parser, page = [], [], RecordingParser(), parse(html)
        reference_parser.feed(html)
        reference_parser.close()
        assert [
            (element.tag, element.attrib)
            for element in page.iter()
            if element.tag not in ("", COMMENT_TAG)
        ] == tags
        assert "".join(page.itertext()) == "".join(texts)
