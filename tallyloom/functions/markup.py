"""Extract records from an HTML page in a single pass over its tags, without building a DOM tree.

Parsing is lenient because stored pages are rarely well formed: names are case-insensitive, an unclosed
element ends with its parent or the page, and unmatched end tags are ignored. Comments, scripts and
styles are skipped entirely, so they contribute neither elements nor text.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# The elements that HTML defines as having no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_REST = f"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+>"
# Like _TAG_REST, but excludes self-closing tags. A trailing slash in an unquoted value is part of the value.
_OPEN_TAG_REST = rf"(?:[^>=/]++|/(?!>)|{_ATTRIBUTE_VALUE})*+>"
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | script(?=[\s/>]){_OPEN_TAG_REST}.*?(?:</script\s*>|\Z)
            | style(?=[\s/>]){_OPEN_TAG_REST}.*?(?:</style\s*>|\Z)
            | (/?[a-z]{_TAG_REST})  # a start or end tag, the only markup that is kept
            | /?[a-z].*             # a tag cut off by the end of the page
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/>]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_LONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def truncate_char_refs(html: str) -> str:
    """Truncate numeric character references to eight significant digits.

    Python rejects very long integers, and eight digits is already outside the Unicode range.
    """
    return _LONG_CHAR_REF.sub(r"&#\1", html)


def _unescape_html(text: str) -> str:
    return unescape(truncate_char_refs(text)) if "&" in text else text


@dataclass(frozen=True)
class Field:
    """A value extracted from the first descendant of a record that matches all given selectors.

    The selectors, all lowercase, are the element's ``tag``, an ``attribute`` it must have, and ``inside``,
    an attribute that an ancestor must have. With no selectors, the value comes from the record element
    itself. ``take`` is ``"text"`` for the text content, ``"@name"`` for the value of an attribute,
    or ``"tag"`` for the tag name, which serves as a cheap existence check.
    """

    tag: str | None = None
    attribute: str | None = None
    inside: str | None = None
    take: str = "text"

    def __post_init__(self) -> None:
        if self.take not in ("text", "tag") and not self.take.startswith("@"):
            raise ValueError(
                f"a field takes 'text', 'tag' or '@attribute', not {self.take!r}"
            )

    @property
    def is_own(self) -> bool:
        return not (self.tag or self.attribute or self.inside)


class _FieldMatch(NamedTuple):
    """A field matched by an element. ``value`` is unused for text fields, as text is unknown until the element ends."""

    slot: int
    field: Field
    value: str | None


class _Tag(NamedTuple):
    name: str
    starts: bool
    ends: bool
    # The tag's attributes that are referenced by some field's ``inside`` selector.
    scopes: frozenset[str] = frozenset()
    matches: Sequence[_FieldMatch] = ()


class PageReader:
    """Extracts ``fields`` from each ``record_tag`` element of a page, including nested ones."""

    def __init__(self, record_tag: str, fields: Sequence[Field]) -> None:
        self._record_tag = record_tag
        self._fields = fields
        self._scopes = frozenset(field.inside for field in fields if field.inside)
        # Pages from the same site repeat the same tags, so caching means most are parsed only once.
        self._analysed = lru_cache(maxsize=4096)(self._analyse)

    def records(self, html: str) -> list[list[str | None]]:
        """Return the field values of each record, in document order."""
        tokens = _MARKUP.split(html)
        texts, tags = tokens[::2], tokens[1::2]

        def resolve(value: list | str | None) -> str | None:
            return (
                "".join(map(_unescape_html, texts[slice(*value)]))
                if isinstance(value, list)
                else value
            )

        return [
            [resolve(record.get(slot)) for slot in range(len(self._fields))]
            for record in self._walk(tags)
        ]

    def _walk(self, tags: Sequence[str | None]) -> list[dict]:
        """Return one dict per record, mapping each matched slot to a value or a [start, end] span of text nodes."""
        records: list[dict] = []
        # The records and scopes enclosing the current position. Each stack entry saves them to restore on close.
        open_records, scopes = (), frozenset()
        open_elements, open_counts = [], defaultdict(int)
        for position, source in enumerate(tags, 1):
            if source is None:
                continue
            tag = self._analysed(source)
            if tag.starts:
                span = [position, None]
                open_counts[tag.name] += 1
                open_elements.append((tag.name, span, open_records, scopes))
                new_records = ({},) if tag.name == self._record_tag else ()
                for slot, field, value in tag.matches:
                    if field.inside is None or field.inside in scopes:
                        _fill_missing_field(
                            new_records if field.is_own else open_records,
                            slot,
                            span if field.take == "text" else value,
                        )
                if new_records:
                    records += new_records
                    open_records = new_records + open_records
                if tag.scopes:
                    scopes |= tag.scopes
            if tag.ends and open_counts[tag.name]:
                closed_name = None
                while closed_name != tag.name:
                    closed_name, span, open_records, scopes = open_elements.pop()
                    open_counts[closed_name] -= 1
                    span[1] = position
        return records

    def _analyse(self, source: str) -> _Tag:
        name_match = _TAG_NAME.match(source)
        name = name_match[1].lower()
        end = name_match.end()
        if source.startswith("/"):
            return _Tag(name, starts=False, ends=True)
        attributes = {}
        for attr_match in _ATTRIBUTE.finditer(source, end):
            attributes[attr_match[1].lower()] = _unescape_html(
                attr_match[2] or attr_match[3] or attr_match[4] or ""
            )
            end = attr_match.end()
        matches = []
        for slot, field in enumerate(self._fields):
            expected_name = self._record_tag if field.is_own else field.tag
            if expected_name in (None, name) and field.attribute in (None, *attributes):
                value = (
                    attributes.get(field.take[1:])
                    if field.take.startswith("@")
                    else name
                )
                matches.append(_FieldMatch(slot, field, value))
        ends = name in VOID_ELEMENTS or source.endswith("/>", end)
        return _Tag(
            name,
            starts=True,
            ends=ends,
            scopes=self._scopes.intersection(attributes),
            matches=matches,
        )


def _fill_missing_field(
    records: Sequence[dict], slot: int, value: list | str | None
) -> None:
    """Set ``slot`` on the records that lack it, innermost first. If a record has it, so do all enclosing records."""
    for record in records:
        if slot in record:
            return
        record[slot] = value
