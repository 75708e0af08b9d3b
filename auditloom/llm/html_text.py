"""Extract visible text, title and links from HTML in one linear pass, tolerating bad markup."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|noscript)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?[a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_PATTERN = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)

# The HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section "
    "summary table td th title tr ul".split()
)


class Page(NamedTuple):
    """A parsed page: text with one line per block, an optional title, and (tag, URL) links."""

    text: str
    title: str | None
    links: list[tuple[str, str]]


def parse_page(html: str) -> Page:
    """Parse HTML: strip comments, scripts and styles, decode entities and collapse whitespace."""
    parts = _MARKUP_PATTERN.split(html)
    lines = []
    line_parts = [parts[0]]
    title = None
    links = []
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append(_to_plain_text(line_parts))
            line_parts = []
            if tag == "/title" and title is None:
                title = lines[-1]
        elif attributes and (link_match := _LINK_PATTERN.search(attributes)):
            links.append(
                (tag, _safe_unescape(link_match[link_match.lastindex]).strip())
            )
        line_parts.append(text)
    return Page(
        "\n".join(filter(None, [*lines, _to_plain_text(line_parts)])), title, links
    )


def _to_plain_text(parts: list[str]) -> str:
    return " ".join(_safe_unescape("".join(parts)).split())


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits.
        return text
