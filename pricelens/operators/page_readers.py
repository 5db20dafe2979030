"""Extract raw text fields from each page type. Cleaning and type casting are done in Spark."""

from collections.abc import Iterator
from urllib.parse import urljoin
from xml.etree.ElementTree import Element

_STRUCTURAL_TAGS = {"form", "ol", "table", "ul"}
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


def _find_by_attribute(
    page: Element, tag: str, attribute: str, value: str
) -> list[Element]:
    return [element for element in page.iter(tag) if element.get(attribute) == value]


def _first_href(links: list[Element]) -> str | None:
    return next((link.get("href") for link in links if "href" in link.attrib), None)


def _body_rows(table: Element) -> list[Element]:
    rows = (
        row for child in table for row in (child if child.tag == "tbody" else [child])
    )
    return [row for row in rows if row.tag == "tr"]


def _find_by_path(
    elements: list[Element], *steps: str | tuple[str, int]
) -> list[Element]:
    """Descend one level per step. A tag selects all matching children; `(tag, n)` selects the n-th (1-based)."""
    for step in steps:
        tag, child_slice = (
            (step, slice(None))
            if isinstance(step, str)
            else (step[0], slice(step[1] - 1, step[1]))
        )
        elements = [
            child for element in elements for child in element.findall(tag)[child_slice]
        ]
    return elements


def _resolve_url(href: str | None, url: str) -> str | None:
    if href is None or href.startswith(("https://", "http://")):
        return href
    try:
        return urljoin(url, href)
    except ValueError:
        return href


def read_listing(page: Element, url: str, selectors: dict[str, str]) -> dict:
    """Extract the last-page link, and each product cell's child element text and link."""
    cells = [
        {
            "pieces": [text for child in cell for text in child.itertext()],
            "url": _first_href(cell.findall("a")),
        }
        for cell in _find_by_attribute(
            page, "td", "class", selectors["product_cell_class"]
        )
    ]
    return {
        "last_href": _first_href(
            _find_by_attribute(page, "a", "title", selectors["last_page_title"])
        ),
        "cells": cells,
    }


def read_offers(page: Element, url: str, selectors: dict[str, str]) -> dict:
    """Extract the link in the third cell of each offer table's first body row, skipping tables with no body rows."""
    offers = []
    for table in _find_by_attribute(
        page, "table", "itemprop", selectors["offer_itemprop"]
    ):
        if not (rows := _body_rows(table)):
            continue
        offer = {}
        if links := _find_by_path(rows[:1], ("td", 3), "a"):
            offer["onclick"] = links[0].get("onclick")
            offer["price_text"] = "".join(links[0].itertext())
            offer["href"] = _resolve_url(links[0].get("href"), url)
        offers.append(offer)
    return {"offers": offers}


def _iter_price_elements(
    page: Element, selectors: dict[str, str]
) -> Iterator[list[Element]]:
    """Yield candidate price elements in priority order: special price, regular price, first search result."""
    regular_spans = _find_by_path(
        _find_by_attribute(page, "div", "class", selectors["product_block_class"]),
        "div",
        "span",
        "span",
    )
    yield _find_by_path(regular_spans, ("span", 2))
    yield regular_spans
    if results := set(
        _find_by_attribute(page, "li", "class", selectors["search_result_class"])
    ):
        result_lists = (
            [item for item in parent if item in results] for parent in page.iter()
        )
        first_results = [items[0] for items in result_lists if items]
        yield _find_by_path(
            first_results,
            "div",
            ("div", 2),
            ("div", 2),
            ("span", 1),
            "span",
            ("span", 2),
        )


def read_own_price(page: Element, url: str, selectors: dict[str, str]) -> dict:
    """Return the number of the first matching price rule and its first amount in document order."""
    attribute = selectors["price_attribute"]
    for rule, spans in enumerate(_iter_price_elements(page, selectors), 1):
        if price_spans := {span for span in spans if attribute in span.attrib}:
            return {
                "rule": rule,
                "amount": next(
                    span for span in page.iter("span") if span in price_spans
                ).get(attribute),
            }
    return {}


def read_hits(page: Element, title: str, selectors: dict[str, str]) -> dict:
    """Extract the direct text nodes of the links in the first cell below each result table's header."""
    tables = _find_by_attribute(page, "table", "class", selectors["hit_table_class"])
    links = [
        link
        for table in tables
        for link in _find_by_path(_body_rows(table)[1:2], ("td", 1), "a")
    ]
    return {
        "hits": [
            text
            for link in links
            for text in (link.text, *(child.tail for child in link))
            if text
        ]
    }


def read_layout(page: Element) -> list[str]:
    """Return the page's distinct `tag.class` signatures, stripping digits from classes to ignore instance numbers."""
    tag_classes = {(element.tag, element.get("class", "")) for element in page.iter()}
    layout_tags = (
        (tag, classes)
        for tag, classes in tag_classes
        if classes or tag in _STRUCTURAL_TAGS
    )
    return sorted(
        {
            ".".join([tag, *classes.translate(_STRIP_DIGITS).split()])
            for tag, classes in layout_tags
        }
    )
