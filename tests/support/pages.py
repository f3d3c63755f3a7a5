"""A simple, slow reference HTML parser built on the standard library, used to verify the production parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tallyloom.functions.markup import VOID_ELEMENTS, Field


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def ancestors(self) -> list["Element"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def find(self, selector: Field) -> "Element | None":
        if not (selector.tag or selector.attribute or selector.inside):
            return self
        for element in self.descendants():
            ancestor_attrs = [
                name for ancestor in element.ancestors() for name in ancestor.attributes
            ]
            has_attribute = selector.attribute in (None, *element.attributes)
            if (
                selector.tag in (None, element.tag)
                and has_attribute
                and selector.inside in (None, *ancestor_attrs)
            ):
                return element
        return None

    def value(self, selector: Field) -> str | None:
        element = self.find(selector)
        if element is None:
            return None
        return {"text": element.text(), "tag": element.tag}.get(
            selector.take, element.attributes.get(selector.take[1:])
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        if tag not in ("script", "style"):
            self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_endtag(self, tag: str) -> None:
        for element in (self.current, *self.current.ancestors()):
            if element.tag == tag:
                self.current = element.parent
                return

    def handle_data(self, data: str) -> None:
        self.current.children.append(data)


def parse_articles(html: str | None) -> list[Element]:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return [
        element for element in builder.root.descendants() if element.tag == "article"
    ]
