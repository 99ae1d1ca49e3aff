"""Parse HTML into nested token streams of block elements and text, inferring omitted closing tags."""

import html
import re
from typing import NamedTuple

TEXT = "#text"
# As in browsers, deeper elements are flattened into their ancestor at this depth. Their text is preserved.
MAX_DEPTH = 96


def _parse_tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
_INLINE_TAGS = _parse_tag_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_tag_set(
    "area base br col embed hr input link meta param source track"
)
_IMPLIED_TAGS = _parse_tag_set("html head body tbody")
HEADINGS = _parse_tag_set("h1 h2 h3 h4 h5 h6")
_ALLOWED_IN_PARAGRAPH = _parse_tag_set(
    "audio button canvas label math object option select svg video"
)
_CLOSED_BY = {
    "li": _parse_tag_set("li"),
    "dt": _parse_tag_set("dt dd"),
    "dd": _parse_tag_set("dt dd"),
    "td": _parse_tag_set("td th tr"),
    "th": _parse_tag_set("td th tr"),
    "tr": _parse_tag_set("tr"),
    "option": _parse_tag_set("option"),
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}
_CONTAINERS = _parse_tag_set("div section table tr td")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|([^<]++|<)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """An element with its child tokens, or a text node with a count of the characters inside links.

    An element's label combines its tag with its class, id and role names, with page-specific numbers removed.
    """

    label: str
    children: tuple | list = ()
    text: str = ""
    linked: int = 0


def tokenize(page: str) -> list[Token]:
    """Return the page's top-level tokens, dropping scripts, styles and comments and reducing inline markup to text."""
    stack = [("", "", [])]
    text_parts = []
    link_chars = 0
    in_link = False

    def close_element() -> None:
        _, label, children = stack.pop()
        if children:
            stack[-1][2].append(
                Token(label + _get_structure_signature(label, children), children)
            )

    for _, closing, tag, attributes, text in [
        *_TOKEN.findall(page),
        ("", "/", "p", "", ""),
    ]:
        tag = tag.lower()
        if text:
            text_parts.append(html.unescape(text))
            link_chars += len(text_parts[-1].strip()) if in_link else 0
        elif not tag or tag in _INLINE_TAGS or tag in _IMPLIED_TAGS:
            in_link = not closing if tag == "a" else in_link
        elif tag in _VOID_TAGS:
            text_parts.append(" ")
        else:
            if text_parts and (block_text := " ".join("".join(text_parts).split())):
                stack[-1][2].append(
                    Token(TEXT, (), block_text, min(link_chars, len(block_text)))
                )
            text_parts = []
            link_chars = 0
            in_link = in_link and not closing
            if closing:
                depth = next(
                    (
                        depth
                        for depth in range(len(stack) - 1, 0, -1)
                        if stack[depth][0] == tag
                    ),
                    len(stack),
                )
                while len(stack) > depth:
                    close_element()
                continue
            while _is_closed_by(stack[-1][0], tag):
                close_element()
            if len(stack) <= MAX_DEPTH and not attributes.endswith("/"):
                stack.append(
                    (tag, _build_label(tag, attributes) if attributes else tag, [])
                )
    while len(stack) > 1:
        close_element()
    return stack[0][2]


def _get_structure_signature(label: str, children: list[Token]) -> str:
    """Return a label suffix that distinguishes unnamed elements: link-only lists, and containers by their first child."""
    if label in ("ul", "ol"):
        item_tokens = (token for item in children for token in item.children)
        return (
            ">#link"
            if all(token.linked >= max(len(token.text), 1) for token in item_tokens)
            else ""
        )
    if label in _CONTAINERS:
        return (
            ">#link"
            if 2 * children[0].linked > len(children[0].text)
            else f">{children[0].label.partition('>')[0]}"
        )
    return ""


def _is_closed_by(open_tag: str, tag: str) -> bool:
    return (
        tag not in _ALLOWED_IN_PARAGRAPH
        if open_tag == "p"
        else tag in _CLOSED_BY.get(open_tag, ())
    )


def _build_label(tag: str, attributes: str) -> str:
    names = set()
    for attribute, *value_groups in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), "".join(value_groups)
        if attribute in ("class", "id", "role"):
            names.update(_normalise_name(name) for name in value.split())
        elif attribute == "hidden" or attribute == "style" and _INVISIBLE.search(value):
            names.add("hidden")
    return ".".join([tag, *sorted(names - {""})])


def _normalise_name(name: str) -> str:
    """Normalise ``postBody-1234`` to ``post-body``. Short codes such as ``c2`` keep their digits to stay distinct."""
    return (
        name.lower()
        if len(name) <= 4 and name.isalnum()
        else "-".join(_NAME_WORD.findall(name)).lower()
    )
