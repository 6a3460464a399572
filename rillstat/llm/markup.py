"""Extract the visible text, title and links of an HTML page in a single pass, in worst-case linear time."""

import re
from dataclasses import dataclass, field
from html import unescape

from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Inline elements continue the current line; any other tag starts a new one.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark "
    "q s samp small span strong sub sup time tt u var wbr".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<hidden>script|style|template|noscript|title)(?=[\s/>])[^>]*+>?(?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass
class Page:
    """Content extracted from a page.

    Each entry in ``links`` has an unresolved ``url`` and its anchor ``text``. ``metas`` holds the
    attributes of each meta tag.
    """

    text: str = ""
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def _normalize_text(fragments: list[str]) -> str:
    return " ".join(unescape("".join(fragments)).split())


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def parse_html(html: str) -> Page:
    """Parse HTML into a ``Page`` with one line per text block and whitespace collapsed.

    Unterminated markup extends to the end of the input.
    """
    page = Page()
    fragments = []
    breaks = [0]
    position = 0
    open_anchor: tuple[dict[str, str], int] | None = None
    for tag in _MARKUP_PATTERN.finditer(html):
        fragments.append(html[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            if open_anchor:
                open_anchor[0]["text"], open_anchor = (
                    _normalize_text(fragments[open_anchor[1] :]),
                    None,
                )
            if not tag["closing"] and (
                url := _parse_attributes(tag["attributes"]).get("href")
            ):
                page.links.append({"url": url, "text": ""})
                open_anchor = page.links[-1], len(fragments)
        elif name == "meta":
            page.metas.append(_parse_attributes(tag["attributes"]))
        elif name and name not in INLINE_ELEMENTS:
            fragments.append(" ")
            breaks.append(len(fragments))
        elif page.title is None and (tag["hidden"] or "").lower() == "title":
            page.title = _normalize_text([tag["content"]])
    fragments.append(html[position:])
    lines = (
        _normalize_text(fragments[start:stop])
        for start, stop in zip(breaks, [*breaks[1:], None])
    )
    page.text = "\n".join(filter(None, lines))
    return page
