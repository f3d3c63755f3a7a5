"""Split an HTML page into text blocks, each with a hash of the DOM subtree that contains it."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

from tallyloom.functions.markup import VOID_ELEMENTS, truncate_char_refs

# Elements with no visible text, and inline elements, which do not start a new block.
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" and "tag-cookies" describe an element's content and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    path: int
    marks: frozenset[str]
    is_hidden: bool
    is_main: bool
    content: list[str] = field(default_factory=list)
    subtree: int = 0
    prose: int = 0
    holds_title: bool = False
    holds_story: bool = False
    is_furniture: bool = False
    article: "_Element | None" = None


@lru_cache(maxsize=4096)
def _boilerplate_markers(tag: str, names: str) -> frozenset[str]:
    if tag in ("html", "body", "main"):
        return frozenset()
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    return frozenset((words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS))


class _BlockCollector(HTMLParser):
    """Collects a page's elements in document order, and its text blocks as (element, text, is_link_heavy)."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", None, 0, frozenset(), False, False)]
        self.blocks: list[tuple[_Element, str, bool]] = []
        self._open, self._containers, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._texts: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            container = self._containers[-1]
            is_link_heavy = 2 * self._linked > len(text)
            self.blocks.append((container, text, is_link_heavy))
            container.content.append(text)
            container.prose += 0 if is_link_heavy else len(text)
        self._texts, self._linked = [], 0

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._containers[-1]:
            self._end_block()
            self._containers.pop()
            element.subtree = xxhash.xxh3_64_intdigest(
                "\0".join(element.content).encode(), element.path
            )
            if parent := element.parent:
                parent.content.append(str(element.subtree))
                parent.prose += element.prose
                parent.holds_title |= element.holds_title or element.tag == "h1"
                parent.holds_story |= (
                    element.holds_story or element.is_main or element.tag == "article"
                )
        return element.tag

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in VOID_ELEMENTS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block and not any(
            self._open_tags[name]
            for name in ("button", "object", "template", "noscript")
        ):
            self.handle_endtag("p")
            while self._containers[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(self._containers[-1].tag)
        attrs = {name: value or "" for name, value in attributes}
        markers = _boilerplate_markers(
            tag,
            f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}",
        )
        is_hidden = self._open[-1].is_hidden or tag in HIDDEN_TAGS or "hidden" in attrs
        is_hidden = (
            is_hidden or "style" in attrs and bool(_DISPLAY_NONE.search(attrs["style"]))
        )
        parent = self._containers[-1]
        path_hash = xxhash.xxh3_64_intdigest(tag.encode(), parent.path)
        element = _Element(
            tag,
            parent,
            path_hash,
            markers,
            is_hidden,
            "main" in (tag, attrs.get("role")),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if (is_block or markers) and not is_hidden:
            self._end_block()
            self._containers.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] > 0 and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._texts.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it is not emitted as text.
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()


def extract_blocks(html: str) -> list[tuple[int, str | None]]:
    """Return (subtree hash, text) for each visible block. The text is None for blocks outside the main content.

    The hash covers the tag path to the block's element and all descendant text, but no attributes.
    """
    parser = _BlockCollector()
    parser.feed(truncate_char_refs(html))
    parser.close()
    root, *elements = parser.elements
    for element in elements:
        parent = element.parent
        # Neither an article's own header (it holds the title) nor a layout wrapper around most of the content is
        # boilerplate.
        markers = element.marks - {"header"} if parent.article else element.marks
        is_wrapper = (
            element.holds_story or element.holds_title
        ) and 2 * element.prose > root.prose
        is_comment = (
            bool(markers & {"aside", "comment", "comments", "related"})
            and not element.holds_title
        )
        is_nested = (
            element.tag == "article"
            and parent.article is not None
            and not element.holds_title
        )
        element.is_furniture = (
            parent.is_furniture
            or is_comment
            or is_nested
            or bool(markers)
            and not is_wrapper
        )
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        element.is_main |= parent.is_main
    articles = [
        element
        for element in elements
        if element.article is element and not element.is_furniture
    ]
    require_title = any(article.holds_title for article in articles)
    require_main = any(element.is_main for element in elements)

    def is_content(element: _Element, is_link_heavy: bool) -> bool:
        if articles:
            return element.article is not None and (
                element.article.holds_title or not require_title
            )
        return (element.is_main or not require_main) and not is_link_heavy

    return [
        (
            element.subtree - (1 << 63),
            (
                text
                if not element.is_furniture and is_content(element, is_link_heavy)
                else None
            ),
        )
        for element, text, is_link_heavy in parser.blocks
    ]
