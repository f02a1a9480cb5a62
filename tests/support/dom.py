"""A slow but simple HTML DOM built on the standard library's parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

from creatorloom.functions.text import WHITE_SPACE

VOID_TAGS = {"br", "img", "meta", "hr", "input"}


@dataclass
class Element:
    """An HTML element.

    ``content`` is a flat list of everything up to the end tag: elements, text nodes and
    ``(end tag,)`` tuples.
    """

    tag: str
    attributes: dict[str, str]
    content: list = field(default_factory=list)

    def find_all(
        self, tag: str, css_class: str | None = None, mark: str | None = None
    ) -> list:
        return [
            node
            for node in self.content
            if isinstance(node, Element)
            and node.tag == tag
            and (
                css_class is None
                or css_class in node.attributes.get("class", "").split()
            )
            and (mark is None or node.attributes.get("data-e2e") == mark)
        ]

    def find(self, tag: str, css_class: str | None = None, mark: str | None = None):
        return next(iter(self.find_all(tag, css_class, mark)), None)

    def links(self, css_class: str | None = None) -> list[str]:
        anchors = self.find_all("a", css_class)
        return [
            anchor.attributes["href"]
            for anchor in anchors
            if "href" in anchor.attributes
        ]

    def text(self, trim_pieces: bool = False) -> str:
        text_nodes = (node for node in self.content if isinstance(node, str))
        return "".join(
            node.strip(WHITE_SPACE) if trim_pieces else node for node in text_nodes
        )

    def sole_text(self) -> str | None:
        """Return the element's single text node if only wrapper tags surround it, else None."""
        nodes = list(self.content)
        while nodes and isinstance(nodes[0], Element) and nodes[0].tag not in VOID_TAGS:
            nodes.pop(0)
        while nodes and isinstance(nodes[-1], tuple) and nodes[-1] != ():
            nodes.pop()
        return nodes[0] if len(nodes) == 1 and isinstance(nodes[0], str) else None


class _DomParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self._add(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        if indices:
            self.open.pop(indices[-1])
        self._add((tag,))

    def handle_data(self, data):
        if self.open[-1].tag in ("script", "style"):
            return
        for element in self.open:
            ends_with_text = element.content and isinstance(element.content[-1], str)
            element.content.append(
                element.content.pop() + data if ends_with_text else data
            )

    def handle_comment(self, data):
        self._add(())

    def _add(self, node):
        for element in self.open:
            element.content.append(node)


def parse(html: str | None) -> Element:
    parser = _DomParser()
    parser.feed(html or "")
    parser.close()
    return parser.open[0]
