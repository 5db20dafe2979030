"""Parse HTML into an `ElementTree` tree, since Spark's `xpath` accepts only well-formed XML.

The standard library's `html.parser` tokenizes the input and `TreeBuilder` builds the tree. This module
connects the two and inserts the end tags that HTML allows a page to omit.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

# Element groups from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = "article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section ul"
_CELL_TAGS = frozenset({"td", "th", "caption", "colgroup"})
_ROW_TAGS = _CELL_TAGS | {"tr"}
_SECTION_TAGS = _ROW_TAGS | {"thead", "tbody", "tfoot"}
_TABLE_TAGS = frozenset({"table"})
_TABLE_OR_CELL_TAGS = _TABLE_TAGS | _CELL_TAGS

# Maps a start tag to (tags it implicitly closes, tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS.split(), ({"p"}, _TABLE_OR_CELL_TAGS)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_SECTION_TAGS, _TABLE_TAGS)),
    **dict.fromkeys(("td", "th"), (_CELL_TAGS, _TABLE_TAGS)),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd", "p"}, _TABLE_OR_CELL_TAGS | {"dl"})),
    "tr": (_ROW_TAGS, _TABLE_TAGS),
    "table": ({"table", "p"}, _CELL_TAGS),
    "li": ({"li", "p"}, _TABLE_OR_CELL_TAGS | {"ul", "ol"}),
    "a": ({"a"}, _TABLE_OR_CELL_TAGS),
    "option": ({"option"}, _TABLE_OR_CELL_TAGS),
}

_NAMED_REFERENCE = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*[;=]?)")
# Python rejects numeric character references with thousands of digits, so leave oversized ones undecoded.
_OVERSIZED_NUMERIC_REFERENCE = re.compile(r"&(?=#[0-9]{100})")

_REMEMBERED_TAGS = 10_000
_REMEMBERED_TAG_LENGTH = 300

COMMENT_TAG = "!"


def _escape_literal_ampersands(start_tag: str) -> str:
    """Escape ampersands that browsers treat as literal in attributes, such as `&copy=2` in a URL.

    In attributes, browsers only decode complete entity names that are not followed by `=`.
    """
    return _NAMED_REFERENCE.sub(
        lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", start_tag
    )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._known_tags = {}

    def tree_of(self, page: str) -> Element:
        self.reset()
        # Index open depths by tag so end tags can be matched without scanning the stack.
        self._tree, self._open, self._depths = TreeBuilder(), [], defaultdict(list)
        self.handle_data = self._tree.data
        self._tree.start("", {})
        self.feed(_OVERSIZED_NUMERIC_REFERENCE.sub("&amp;", page))
        # Flush any truncated input left in the parser's buffer.
        if (
            self.rawdata.startswith("<")
            and not self.cdata_elem
            and len(self.rawdata) > 1
        ):
            self.handle_comment(self.rawdata)
        elif self.rawdata:
            self._tree.data(self.rawdata if self.cdata_elem else unescape(self.rawdata))
        self._end_from(0)
        return self._tree.end("")

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._tree.end(tag := self._open.pop())
            self._depths[tag].pop()

    def _is_exposed(self, tag: str, boundary_tags: Collection[str]) -> bool:
        """Return whether `tag` is in scope: open, with none of `boundary_tags` open inside it."""
        tag_depths = self._depths[tag]
        return bool(tag_depths) and all(
            depths[-1] < tag_depths[-1]
            for name in boundary_tags
            if (depths := self._depths[name])
        )

    def _start(self, tag: str, attributes: dict[str, str], is_empty: bool) -> None:
        if tag in _IMPLIED_END_TAGS:
            end_tags, boundary_tags = _IMPLIED_END_TAGS[tag]
            for end_tag in end_tags:
                while self._depths[end_tag] and self._is_exposed(
                    end_tag, boundary_tags
                ):
                    self._end_from(self._depths[end_tag][-1])
        self._tree.start(tag, attributes)
        if is_empty:
            self._tree.end(tag)
        else:
            self._depths[tag].append(len(self._open))
            self._open.append(tag)

    def handle_starttag(self, tag: str, attrs: list, is_empty: bool = False) -> None:
        raw_tag = self.get_starttag_text()
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if (
            "&" in raw_tag
            and (escaped_tag := _escape_literal_ampersands(raw_tag)) != raw_tag
        ):
            attributes = next(
                (element.attrib for element in _PageParser().tree_of(escaped_tag)),
                attributes,
            )
        self._start(*(parsed_tag := (tag, attributes, is_empty or tag in _VOID_TAGS)))
        if len(self._known_tags) < _REMEMBERED_TAGS and tag not in (
            "script",
            "style",
            "title",
            "textarea",
        ):
            self._known_tags[raw_tag] = parsed_tag

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs, is_empty=True)

    def handle_endtag(self, tag: str) -> None:
        if self._is_exposed(
            tag,
            (
                ()
                if tag == "table"
                else _TABLE_TAGS if tag in _SECTION_TAGS else _TABLE_OR_CELL_TAGS
            ),
        ):
            self._end_from(self._depths[tag][-1])

    def handle_comment(self, data: str) -> None:
        self._start(COMMENT_TAG, {}, is_empty=True)

    handle_decl = handle_pi = handle_comment

    # Unlike `html.parser`, the next two methods match browsers: `<!-->` and `<![...>` are complete comments.

    def parse_comment(self, i: int, report: bool = True) -> int:
        if (end := self.rawdata.find("-->", i + 2)) < 0:
            return end
        self.handle_comment("")
        return end + 3

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    # The last three methods are only optimizations: tags repeat heavily within a site, and line numbers are unused.

    def parse_starttag(self, i: int) -> int:
        end = self.rawdata.find(">", i, i + _REMEMBERED_TAG_LENGTH) + 1
        if not (parsed_tag := self._known_tags.get(self.rawdata[i:end])):
            return super().parse_starttag(i)
        self._start(*parsed_tag)
        return end

    def parse_endtag(self, i: int) -> int:
        if (
            self.cdata_elem
            or not self._open
            or not self.rawdata.startswith(f"</{self._open[-1]}>", i)
        ):
            return super().parse_endtag(i)
        self._tree.end(tag := self._open.pop())
        self._depths[tag].pop()
        return i + len(tag) + 3

    def updatepos(self, i: int, j: int) -> int:
        return j


def parse_pages(pages: Iterable[str]) -> Iterator[Element]:
    """Parse each page into a tree of any depth. Comments become empty `COMMENT_TAG` elements. Never raises."""
    return map(_PageParser().tree_of, pages)
